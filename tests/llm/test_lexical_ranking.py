import math
import random
import re
from collections import Counter

from fleetscope.llm import lexical_ranking
from fleetscope.llm.lexical_ranking import rank_documents, run_benchmark_matches

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(docs, queries, k):
    bags = [(i, Counter(words(text)), len(words(text))) for i, text in docs]
    bags = [b for b in bags if b[2]]
    count, length = len(bags), sum(b[2] for b in bags)
    holding = Counter(word for _, bag, _ in bags for word in bag)
    out = set()
    for q, text in queries:
        scored = []
        for i, bag, n in bags:
            m = 25 + 75 * n * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in words(text) if bag[t])
            if score > 0:
                scored.append((-score, i is None, i))
        out |= {(q, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)}
    return out


def search(spark, docs, queries, k):
    found = rank_documents(spark.createDataFrame([(*d, 1) for d in docs], "id long, text string, score int"),
                           spark.createDataFrame(queries, "id long, text string"), k).collect()
    assert len(found) == len({(r.query_id, r["rank"]) for r in found})
    return {tuple(r) for r in found}


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_ranking, "BLOCK_BYTES", 120)
    monkeypatch.setattr(lexical_ranking, "SLICE_BYTES", 50)
    monkeypatch.setattr(lexical_ranking, "SCORED_CELLS", 300)
    rng = random.Random(8)
    vocabulary = "Sea sky Öl oil o'clock x2 ÖL the The the über 日本 salt-lake".split() + [f"w{i}" for i in range(20)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    docs = [(i, text(rng.choice([1, 3, 10, 60]))) for i in range(300)]
    docs += [(10_000 - i, docs[5][1]) for i in range(200)] + [(400, None), (401, ""), (402, "-- !!"), (403, text(20_000)), (3, docs[3][1]), (None, docs[4][1])]
    queries = [(i, text(rng.choice([1, 5, 30]))) for i in range(12)] + [(50, docs[5][1] + "  the THE"), (51, None), (52, "unseen"), (53, "")]
    assert search(spark, docs, queries, 4) == brute_force(docs, queries, 4)


def test_few_documents(spark):
    docs = [(2**62 + 1, "salt"), (7, "salt lake"), (8, "lake")]
    assert search(spark, docs, [(1, "salt"), (None, "lake"), (1, "salt")], 5) == brute_force(docs, [(1, "salt")], 5)
    assert search(spark, [], [(1, "salt")], 5) == set() == search(spark, docs, [], 5) == search(spark, [(1, None)], [(1, "salt")], 5)


def test_stored_items_find_the_documents_that_quote_them(spark, sf001):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{sf001}/{name}.parquet").select(*columns).collect()]
    columns = ["doc_id", "text"]
    docs = read("documents")
    columns = ["item_id", "text"]
    found = run_benchmark_matches(spark, sf001)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == brute_force(docs, read("benchmark"), 10)
