import os

from pyspark.sql import functions as F

from fleetscope.llm.quality_classifier import learned_rows, run_quality_scores, score_quality, train_quality


def test_odd_rows_and_missing_labels(spark):
    # Invented rows: plain sentences are good, shouted symbols are bad.
    good = [(i, f"the weather of day {i} was calm and the sea was quiet", 7) for i in range(100)]
    bad = [(200 + i, f"$$$ WIN {i} !!! $$$ CLICK !!! $$$ NOW !!!", 7) for i in range(100)]
    odd = [(900, None, 7), (901, "", 7), (902, " ".join(r[1] for r in good) * 100, 7), (None, "the sea", 7)]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(r[0], int(r[0] < 200)) for r in good + bad] + [(900, None), (None, 1)], "doc_id long, quality int")
    model = train_quality(docs, labels, F.lit(True))
    scores = {r.doc_id: r.quality_score for r in score_quality(docs, model).collect()}
    assert min(scores[r[0]] for r in good) > 0.5 > max(scores[r[0]] for r in bad)
    assert scores[902] > 0.5 and scores[900] == scores[901] and all(0 <= s <= 1 for s in scores.values())
    assert {r.quality_score for r in score_quality(docs, train_quality(docs, labels.limit(0), F.lit(True))).collect()} == {0.5}
    assert score_quality(docs.limit(0), model).count() == 0


def test_held_out_documents_are_ranked_by_quality(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").filter(~learned_rows())
    rows = run_quality_scores(spark, base).filter("held_out").join(labels, "doc_id").collect()
    good, bad = ([r for r in rows if r.quality == q] for q in (1, 0))
    wins = sum((g.score > b.score) + (g.score == b.score) / 2 for g in good for b in bad)
    assert wins / len(good) / len(bad) > 0.98
    assert sum(r.predicted for r in good) / len(good) > 0.97 and sum(r.predicted for r in bad) / len(bad) < 0.3
