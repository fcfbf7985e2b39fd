import os

import numpy as np
from pyspark.sql import functions as F

from fleetscope.llm import language_id
from fleetscope.llm.language_id import DIMENSIONS, bundle, identify_languages, learn_prototypes, learned_rows, run_language_predictions


def plain_profile(text):
    letters = "".join(c.lower()[0] if c.isalpha() else " " for c in text)
    letters = " " + " ".join(letters.split()) + " "
    total = np.zeros(DIMENSIONS)
    for a, b, c in zip(letters, letters[1:], letters[2:]):
        v = [language_id._letter_vector(ord(x)).astype(int) for x in (a, b, c)]
        total += np.roll(v[0], 2) * np.roll(v[1], 1) * v[2]
    return total


def test_profiles_match_their_definition(monkeypatch):
    texts = ["Ab cd", "", "12 x 3", "漢字 Éa", "--", "a", "one two three four"]
    want = np.array([plain_profile(t) if any(c.isalpha() for c in t) else np.zeros(DIMENSIONS) for t in texts])
    assert np.array_equal(bundle(texts, np.arange(len(texts)), len(texts)), want)
    monkeypatch.setattr(language_id, "_CHUNK_TEXTS", 2)
    assert np.array_equal(bundle(texts, np.arange(len(texts)), len(texts)), want)


def test_odd_texts(spark):
    # Invented rows: nulls, no letters, repeated rows and a column named like the result.
    rows = [(1, "the cat and the dog", "en", 1), (2, "der Hund und die Katze", "de", 1), (3, None, "en", 1),
            (4, "", None, 1), (5, "123 ...", "de", 1), (6, "THE DOG " * 200_000, None, 1), (6, "the dog", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = {(r.doc_id, r.language.lang) for r in identify_languages(docs, learn_prototypes(docs)).collect()}
    assert found == {(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en")}
    nothing = identify_languages(docs, learn_prototypes(docs.filter("lang is null"))).collect()
    assert {r.language.lang for r in nothing} == {"und"} and len(nothing) == len(rows)
    assert identify_languages(docs.limit(0), {}).count() == 0


def test_held_out_accuracy(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    found = run_language_predictions(spark, base)
    docs = spark.read.parquet(f"{base}/documents.parquet").filter(~learned_rows() & F.col("lang").isNotNull())
    right = found.filter("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
