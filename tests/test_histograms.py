"""Bucket statistics, rebucketing and interpolated quantiles."""

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import histograms as H


def test_standard_offsets_every_third_from_35_are_latency_bounds():
    offs = H.standard_offsets()[:120]
    start = offs.index(35)
    assert offs[start::3][:25] == H.LATENCY_BOUNDS_US


def stats_of(spark, counts):
    df = spark.createDataFrame([(counts,)], "counts array<bigint>")
    return H.bucket_stats(df, "counts", "s").select("s").first()["s"]


def test_bucket_stats_example(spark):
    s = stats_of(spark, [0, 2, 0, 3, 5, 0])
    assert (s["count"], s["min"], s["max"], s["mean"], s["p50"], s["p75"]) == (10, 2, 5, 5, 4, 5)
    assert s["stddev"] == -1


def test_bucket_stats_percentiles_and_rejects(spark):
    s = stats_of(spark, [900, 50, 40, 9, 1, 0])
    assert (s["p90"], s["p95"], s["p99"], s["p999"]) == (1, 2, 3, 4)
    assert stats_of(spark, [1, 2, 3]) is None  # overflow slot used
    z = stats_of(spark, [0, 0, 0])
    assert (z["count"], z["min"], z["max"], z["p99"]) == (0, 0, 0, 0)


def rebucketed(spark, offsets, counts):
    df = spark.createDataFrame([(offsets, counts)], "offsets array<bigint>, counts array<bigint>")
    return df.select(H.rebucket(F.col("offsets"), F.col("counts")).alias("b")).first()["b"]


def test_rebucket_examples(spark):
    b = rebucketed(spark, [30000, 35000, 50000, 70000], [1, 2, 3, 4])
    assert b[0] == 3 and b[1] == 6 and all(x == 10 for x in b[2:]) and len(b) == 26
    b = rebucketed(spark, [200000, 400000], [5, 7])
    assert b[:4] == [0, 0, 0, 0] and b[4] == 5 and b[5:] == [12] * 21
    assert rebucketed(spark, [1, 2, 3], [1, 2, 3, 4]) is None


def test_histogram_quantile_example(spark):
    rows = [("g", "35", 10.0), ("g", "60", 30.0), ("g", "103", 38.0), ("g", "+Inf", 40.0)]
    df = spark.createDataFrame(rows, "g string, le string, value double")
    got = {r["q"]: r["value"] for r in H.histogram_quantile(df, [0.1, 0.5, 0.99], ["g"]).collect()}
    assert got[0.1] == pytest.approx(14.0)
    assert got[0.5] == pytest.approx(47.5)
    assert got[0.99] == pytest.approx(103.0)


def test_histogram_quantile_nan_cases(spark):
    rows = [("no_inf", "35", 1.0), ("no_inf", "60", 2.0), ("zero", "35", 0.0), ("zero", "+Inf", 0.0),
            ("one", "+Inf", 5.0)]
    df = spark.createDataFrame(rows, "g string, le string, value double")
    got = {r["g"]: r["value"] for r in H.histogram_quantile(df, [0.5], ["g"]).collect()}
    assert all(v != v for v in got.values())


def test_histogram_quantile_forces_monotonic(spark):
    rows = [("g", "10", 4.0), ("g", "20", 3.0), ("g", "+Inf", 8.0)]
    df = spark.createDataFrame(rows, "g string, le string, value double")
    v = H.histogram_quantile(df, [0.25], ["g"]).first()["value"]
    assert v == pytest.approx(5.0)
