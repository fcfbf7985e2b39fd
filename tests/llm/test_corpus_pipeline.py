from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "web", len(text or "")) for i, text, lang in rows], SCHEMA)


def test_documents_of_one_word_have_a_language(spark):
    # Invented documents: long ones to learn from, single words that share few letters with them, and two without letters.
    long = [(i, text, lang) for i in range(40) for text, lang in [
        ("the cat and the dog went to the house of the man " * 20, "en"), ("le chat et le chien sont dans la maison du roi " * 20, "fr")]]
    short = [(100, "Avec.", "fr"), (101, "Edrere.", "en"), (102, "Pub", "fr"), (103, "Fjord", None), (104, "Jazz", "en")]
    docs = documents(spark, long + short + [(200, "12 ...", "en"), (201, None, "fr")])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, _ in long + short}


def test_dedup_keeps_one_row_of_each_text_whatever_the_ids(spark):
    # Invented documents: a repeated row, missing ids, and an id with two texts of which one is a copy.
    a, b, c, d = (" ".join(f"{word}{i}" for i in range(50)) for word in ("red", "green", "blue", "white"))
    docs = documents(spark, [(i, text, "en") for i, text in [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (2, d), (None, d)]])
    for stage in (corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(r.text for r in kept.collect()) == sorted([a, b, c, d])


def test_columns_of_any_name_pass_the_filtering_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    taken = ("quality_score", "language", "document_key", "row", "digest", "kept", "id", "component_id", "Salt")
    wide = docs.select("*", *(F.col("doc_id").alias(name) for name in taken), F.create_map("lang", "source").alias("tags"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, wide, sf001)
        assert kept.columns == wide.columns
        rows = kept.select("doc_id", *taken).collect()
        assert 0 < len(rows) <= 1000 and all(set(r) == {r.doc_id} for r in rows)


def test_whole_run_packs_what_the_stages_keep(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    pieces = corpus_pipeline.run(spark, sf001)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    rows = pieces.collect()
    assert {r.doc_id for r in rows} == kept and 0.7 < len(kept) / 1000 < 1
    filled = {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in filled.values():  # pieces follow each other without gaps
        assert [start for start, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 4096
