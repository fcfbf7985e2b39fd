import math
import random

from pyspark.sql import functions as F

from fleetscope.llm import topk_search
from fleetscope.llm.topk_search import search_top_k, whole_weights

SCHEMA = "id long, embedding array<float>, score int"


def usable(rows):
    return {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if i is not None and v is not None and all(
        x is not None and math.isfinite(x) for x in v)}


def brute_force(vectors, queries, k):
    out = set()
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


def search(spark, rows, k):
    vectors = spark.createDataFrame(rows, SCHEMA).select("id", whole_weights(F.col("embedding"), 256).alias("weights")).dropna()
    return {tuple(r) for r in search_top_k(vectors, vectors.filter("id % 7 = 0"), k).collect()}


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "GROUP_VECTORS", 300)
    monkeypatch.setattr(topk_search, "GROUP_BOUNDS", 2)
    monkeypatch.setattr(topk_search, "BLOCK_VECTORS", 16)
    rng = random.Random(3)
    eighths = lambda: [rng.randint(-8, 8) / 8 for _ in range(12)]  # exact as floats, with many ties
    rows = [(i, eighths(), 1) for i in range(700)] + [(1000 + i, [0.5] * 12, 1) for i in range(300)]
    rows += [(2001, None, 1), (2002, [None, 1.0], 1), (2009, [math.nan] * 12, 1), (2016, [math.inf] * 12, 1),
             (None, [9.0] * 12, 1), (2023, [], 1), (2024, [1.0], 1)]
    vectors = usable(rows)
    assert search(spark, rows, 5) == brute_force(vectors, [i for i in vectors if i % 7 == 0], 5)


def test_fewer_candidates_than_asked_for(spark):
    rows = [(0, [1.0], 1), (7, [-1.0], 1), (8, [2.0], 1)]
    assert search(spark, rows, 5) == {(0, 1, 8, 131072), (0, 2, 7, -65536), (7, 1, 0, -65536), (7, 2, 8, -131072)}
    assert search(spark, rows + rows, 5) == search(spark, rows, 5)
    assert len(search(spark, rows + rows, 1)) == 2
    assert search(spark, [(0, [1.0], 1)], 5) == set() == search(spark, [], 5)
