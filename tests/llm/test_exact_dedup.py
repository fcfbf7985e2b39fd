import hashlib

from pyspark.sql import functions as F

from fleetscope.llm.exact_dedup import keep_distinct_texts, mark_exact_duplicates

SCHEMA = "doc_id long, text string, digest string, kept int"


def expected(rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    return {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}


def odd_rows():
    """Invented rows: one text on a third of the rows, nulls, near misses, a very long text."""
    rows = [(i, "same text", "x", 1) for i in range(300)]
    rows += [(1000 + i, f"text {i % 250}", None, None) for i in range(500)]
    rows += [(2000, None, None, 1), (2001, "", "", 2), (2002, " ", "", 3), (2003, "Same text", "", 3),
             (2004, "é" * 300_000, "", 3), (2005, "é" * 300_000, "", 3), (2006, "é", "", 3), (2007, "é", "", 3)]
    return rows


def test_groups_equal_texts_only(spark):
    rows = odd_rows()
    got = mark_exact_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in got.collect()} == expected(rows)
    assert got.count() == len(rows)


def test_colliding_digests_do_not_join_texts(spark):
    rows = odd_rows()
    got = mark_exact_duplicates(spark.createDataFrame(rows, SCHEMA), digest=lambda text: F.length(text).cast("string"))
    assert {tuple(r)[:4] for r in got.collect()} == {r[:4] for r in expected(rows)}


def test_empty_table(spark):
    got = mark_exact_duplicates(spark.createDataFrame([], SCHEMA))
    assert got.collect() == [] and got.columns == ["doc_id", "keep_id", "group_size", "kept", "digest"]


def test_null_ids_lose_to_others(spark):
    got = mark_exact_duplicates(spark.createDataFrame([(None, "a", "", 0), (3, "a", "", 0)], SCHEMA)).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in got} == {(None, 3, False), (3, 3, True)}


def test_whole_rows_of_distinct_texts(spark):
    rows = [(1, "a", 10), (5, "a", 50), (3, "b", 30), (None, "b", 0), (None, "c", 7), (8, None, 80), (2, "", 20), (9, "d", 1), (9, "d", 1)]
    docs = spark.createDataFrame([(n, text, i) for i, text, n in rows], "digest int, text string, doc_id long")
    kept = keep_distinct_texts(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(50, "a", 5), (30, "b", 3), (7, "c", None), (80, None, 8), (1, "d", 9)}
    assert kept.count() == 5 and keep_distinct_texts(docs.limit(0)).count() == 0
