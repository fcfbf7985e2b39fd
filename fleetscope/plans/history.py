"""Long-term views of the stored history: hourly roll-ups, series counts and archived latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions import ieee
from fleetscope.functions.series import SERIES, labels_text
from fleetscope.operators import timeseries as ts
from fleetscope.plans.archive import edit_records, ingested
from fleetscope.plans.common import samples
from fleetscope.session import run_folder
from fleetscope.sources import datalog as D
from fleetscope.sources import history as HS
from fleetscope.sources.tables import read_table


def _start_of(width_s: int, at: str = "ts") -> Column:
    """Start of the epoch-aligned window of ``width_s`` seconds that holds ``at``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(at) / F.lit(width_s)) * F.lit(width_s))


def rollup_hours(samples_df: DataFrame) -> DataFrame:
    """Hourly ``samples, min, max, avg, last`` and ``increase`` per series.

    NaN counts as a sample and can be ``last``, but takes no part in the other
    values.  ``increase`` is set for counters: the growth of each sample since
    the one before it, which may lie in an earlier hour; after a drop, growth
    starts from 0.  So the hours of a series add up to its whole increase.
    """
    hours = ts.dedupe_samples(samples_df).withColumn("hour", _start_of(3600))
    return _with_increase(_hours_alone(_with_hash(hours)))


def _with_hash(d: DataFrame) -> DataFrame:
    """Adds ``hash`` of the series: sorting by it first spares most comparisons of long, similar names and labels."""
    return d.withColumn("hash", F.xxhash64(*SERIES))


def _growth(value: Column, before: Column) -> Column:
    return F.when(value < before, value).otherwise(value - before)


def _hours_alone(d: DataFrame, *by: str) -> DataFrame:
    """What the samples of each hour say by themselves.

    ``first`` and ``final`` are its outer values without NaN, ``grown`` the
    growth between them; the step from the hour before is still missing.
    Takes rows from ``_with_hash``.
    """
    key = ["hash", *by, *SERIES, "hour"]
    x, order = ieee.nan_free(F.col("value")), Window.partitionBy(*key).orderBy("ts")
    before = F.last(x, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("x", x).withColumn("before", before).withColumn("at", F.when(F.col("x").isNotNull(), F.col("ts")))
    return d.groupBy(*key).agg(
        F.count(F.lit(1)).alias("samples"), F.min("x").alias("min"), F.max("x").alias("max"), F.avg("x").alias("avg"),
        F.max_by("value", "ts").alias("last"), F.min_by("x", "at").alias("first"), F.max_by("x", "at").alias("final"),
        F.coalesce(F.sum(_growth(F.col("x"), F.col("before"))), F.lit(0.0)).alias("grown")).drop("hash")


def _with_increase(hours: DataFrame) -> DataFrame:
    earlier = Window.partitionBy(*SERIES).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    counter = F.col("metric").endswith("_total") | F.col("metric").endswith("_bucket")
    step = F.coalesce(_growth(F.col("first"), F.col("before")), F.lit(0.0))
    hours = hours.withColumn("before", F.last("final", ignorenulls=True).over(earlier))
    return hours.withColumn("increase", F.when(counter, F.col("grown") + step)).drop("first", "final", "grown", "before")


def changed_hours(rows: DataFrame) -> DataFrame:
    """All samples of the hours of a series in which a load added or lowered one.

    ``rows`` are those of ``read_loads`` with their ``hour``.  The order is that
    in which the hours are summed up, so both take one shuffle and one sort.
    """
    hour = Window.partitionBy("hash", "number", *SERIES, "hour").orderBy("ts")
    whole = hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return _with_hash(rows).withColumn("changes", F.count("change").over(whole)).filter("changes > 0").drop("changes")


def refresh_rollup(spark: SparkSession, history: str, folder: str) -> None:
    """Bring the hourly roll-up in ``folder`` up to date with the loads of ``history``.

    Only hours in which a load added or lowered samples are computed again.  A
    last small file marks the loads as done, so a failed refresh is repeated.
    """
    done = {r.number for r in HS.read_or_empty(spark, f"{folder}/done", "number long").collect()}
    new = HS.load_numbers(spark, history) - done
    if not new:
        return
    rows = HS.read_loads(spark, history, new).withColumn("hour", _start_of(3600))
    hours = _hours_alone(changed_hours(rows), "number")
    hours.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("number").parquet(f"{folder}/hours")
    spark.createDataFrame([(n,) for n in new], "number long").coalesce(1).write.mode("append").parquet(f"{folder}/done")


def read_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The roll-up kept by ``refresh_rollup``, with the columns of ``rollup_hours``."""
    stored = spark.read.parquet(f"{folder}/hours")
    values = [c for c in stored.columns if c not in (*SERIES, "hour", "number")]
    newest = stored.groupBy(*SERIES, "hour").agg(F.max_by(F.struct(*values), "number").alias("newest"))
    return _with_increase(newest.select(*SERIES, "hour", "newest.*"))


def run_rollup_sample_history(spark: SparkSession, base: str) -> DataFrame:
    hours = rollup_hours(samples(spark, base)).withColumn("labels_text", labels_text("lkey")).drop("lkey")
    path = run_folder(spark, "rollup_sample_history")
    HS.write_by_date(hours, path, "hour", ["metric", "instance", "labels_text", "hour"])
    return spark.read.parquet(path).select(
        "metric", "cluster", "dc", "rack", "instance", "labels_text", "hour", "samples", "min", "max", "avg", "last",
        "increase")


def _arrivals(spark: SparkSession, base: str):
    """The stored samples in the batches in which they arrived, one an hour."""
    arrived = read_table(spark, base, "prom_samples").withColumn("load", F.date_trunc("hour", "received_at"))
    for row in arrived.select("load").distinct().sort("load").collect():
        yield arrived.filter(F.col("load").eqNullSafe(F.lit(row.load)))


def run_load_sample_history(spark: SparkSession, base: str) -> DataFrame:
    """Load the stored samples hour by hour of their arrival, and count what each load changed."""
    folder = run_folder(spark, "load_sample_history")
    for number, batch in enumerate(_arrivals(spark, base)):
        changed = HS.load_samples(batch.drop("load", "received_at"), f"{folder}/history")
        counts = batch.groupBy("load", "metric").agg(F.count("*").alias("arrived"), F.count_if(F.col("ts") < F.col("load")).alias("late"))
        counts.join(changed, "metric").write.parquet(f"{folder}/counts/number={number}")
    return spark.read.parquet(f"{folder}/counts").select("load", "metric", "arrived", "added", "lowered", "late")


def run_refresh_sample_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Load the stored samples in the order of their arrival and refresh the hourly roll-up after each load."""
    folder = run_folder(spark, "refresh_sample_rollup")
    for batch in _arrivals(spark, base):
        HS.load_samples(batch.drop("load", "received_at"), f"{folder}/history")
        refresh_rollup(spark, f"{folder}/history", f"{folder}/rollup")
    return read_rollup(spark, f"{folder}/rollup").withColumn("labels_text", labels_text("lkey")).select(
        "metric", "cluster", "dc", "rack", "instance", "labels_text", "hour", "samples", "min", "max", "avg", "last",
        "increase")


def series_cardinality(samples_df: DataFrame) -> DataFrame:
    """Series and samples per cluster and metric, and the label with the most values.

    Samples shrink to one row per series before anything else is counted.
    """
    per_series = ts.prepare(samples_df).groupBy(*SERIES).agg(F.count(F.lit(1)).alias("samples"))
    key = ["cluster", "metric"]
    sizes = per_series.groupBy(*key, "instance").agg(F.count(F.lit(1)).alias("series"), F.sum("samples").alias("samples"))
    sizes = sizes.groupBy(*key).agg(F.sum("series").alias("series"), F.sum("samples").alias("samples"),
                                    F.max("series").alias("max_per_instance"))
    values = per_series.select(*key, F.inline("lkey")).filter(F.col("value") != "").distinct()
    widest = values.groupBy(*key, "key").agg(F.count(F.lit(1)).alias("n")).groupBy(*key).agg(
        F.min(F.struct((-F.col("n")).alias("n"), "key")).alias("w"))
    share = F.col("series") / F.sum("series").over(Window.partitionBy("cluster"))
    return sizes.join(widest, key, "left").select(
        *key, "series", "samples", "max_per_instance", share.alias("share"), F.col("w.key").alias("widest_label"),
        F.coalesce(-F.col("w.n"), F.lit(0)).alias("widest_values"))


def run_series_cardinality(spark: SparkSession, base: str) -> DataFrame:
    return series_cardinality(samples(spark, base))


def archived_latency(records: DataFrame, window_s: int = 300) -> DataFrame:
    """Worst p99 latency, when it was reached, and peak rate per host, timer and window."""
    timers = records.filter((F.col("record_type") == "TIMER") & F.col("ts").isNotNull())
    timers = edit_records(timers, fields={"p99": ("$.samplingStats.p99", "double"), "m1": ("$.rateStats.m1Rate", "double")})
    # the smallest of (-p99, ts) is the greatest latency at its earliest time
    worst = F.min(F.when(F.col("p99").isNotNull(), F.struct((-F.col("p99")).alias("low"), "ts")))
    g = timers.groupBy(D.host_of().alias("host"), "name", _start_of(window_s).alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"), worst.alias("w"), F.max("m1").alias("peak_rate"))
    return g.select("host", "name", "window_start", "records", (F.lit(0.0) - F.col("w.low")).alias("worst_p99_us"),
                    F.col("w.ts").alias("worst_at"), "peak_rate")


def run_archive_latency_history(spark: SparkSession, base: str) -> DataFrame:
    return archived_latency(ingested(spark, base, "archive_latency_history"))
