"""Numbers in collector lines and scrape text, and lines written back."""

from pyspark.sql import functions as F

from fleetscope.functions.ieee import number
from fleetscope.operators.histograms import bucket_stats
from fleetscope.operators.running import running_total


def test_type_suffixes_are_no_numbers(spark):
    texts = {"5": 5.0, "-1.5e3": -1500.0, ".5": 0.5, "5.": 5.0, "+Inf": float("inf"), "5d": None, "5f": None, "": None, "1e": None, "0x1": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", number(F.col("t")).alias("n")).collect()
    assert {r["t"]: r["n"] for r in rows} == texts


def test_running_total_keeps_rows_without_a_slice(spark):
    rows = [("a", 1, 10), ("a", None, 5), ("a", 2, 1), (None, 1, 7)]
    df = spark.createDataFrame(rows, "k string, s int, v long")
    got = running_total(df, ["k"], F.col("s"), [F.desc("s")], F.col("v"), "total", bucket_descending=True).collect()
    assert {(r["k"], r["s"], r["total"]) for r in got} == {("a", 2, 1), ("a", 1, 11), ("a", None, 16), (None, 1, 7)}


def test_statistics_of_a_long_bucket_array(spark):
    counts = [0] * 229 + [3, 0, 0]
    stats = bucket_stats(spark.createDataFrame([(counts,)], "counts array<long>")).first()["stats"]
    assert stats["count"] == 3 and stats["max"] == stats["p50"] > stats["min"] > 10 ** 17
