import os
import random

import numpy as np
from pyspark.sql import functions as F

from fleetscope.llm.toxicity import fit_toxicity, hashed_terms, learned_rows, run_toxicity_scores, score_toxicity, train_toxicity

WORDS = "river stone bread window garden letter morning valley copper silver market bridge".split()


def sentence(rng, *more):
    words = rng.choices(WORDS, k=12) + list(more)
    rng.shuffle(words)
    return " ".join(words)


def test_odd_rows_and_missing_labels(spark):
    # Invented rows: "blarg" stands for an insult.
    rng = random.Random(2)
    clean = [(i, sentence(rng), 5) for i in range(200)]
    toxic = [(300 + i, sentence(rng, "Blarg!"), 5) for i in range(60)]
    odd = [(900, None, 5), (901, "", 5), (902, " ".join(r[1] for r in clean) * 50 + " BLARG", 5), (903, "12 ...", 5), (None, "blarg", 5), (903, "12 ...", 5)]
    docs = spark.createDataFrame(clean + toxic + odd, "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(r[0], int(r[0] >= 300)) for r in clean + toxic] + [(901, None), (None, 0)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels, F.lit(True))
    scores = {r.doc_id: r.toxicity_score for r in score_toxicity(docs, model).collect()}
    assert max(scores[r[0]] for r in clean) < 0.1 and min(scores[r[0]] for r in toxic) > 0.7
    assert scores[902] > 0.7 and scores[900] == scores[901] == scores[903] < 0.1
    assert {r.toxicity_score for r in score_toxicity(docs, train_toxicity(docs, labels.limit(0), F.lit(True))).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_pairs_count_beyond_their_terms():
    # Invented rule: each of two insults is toxic only next to its own group, which no sum of single weights can say.
    rng = random.Random(4)
    pairs = [("blarg", "martians"), ("zonk", "selenites"), ("blarg", "selenites"), ("zonk", "martians"), ("blarg", "zonk"),
             ("martians", "selenites"), ("window", "stone"), ("blarg",), ("zonk",), ("martians",), ("selenites",), ("river",)]
    made = [(sentence(rng, *pair), int(number < 2)) for number, pair in enumerate(pairs) for _ in range(150)]
    samples = [(np.sort(np.fromiter(hashed_terms(text), np.uint32)), label) for text, label in made]
    right = lambda model: np.mean([(model.score(text) >= 0.5) == bool(label) for text, label in made])
    assert right(fit_toxicity(samples)) == 1 and right(fit_toxicity(samples, factors=0)) < 0.95


def test_held_out_documents_are_recognised(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").filter(~learned_rows())
    found = run_toxicity_scores(spark, base)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"] and found.count() == 10_000
    rows = found.filter("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r for r in rows if r.toxic == y] for y in (1, 0))
    assert sum(r.predicted for r in toxic) / len(toxic) > 0.85 and sum(r.predicted for r in clean) / len(clean) < 0.01
