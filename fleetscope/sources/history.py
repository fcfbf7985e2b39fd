"""Labelled sample history stored as Parquet partitioned by UTC date.

Rows are sorted by metric, series and time inside each file, so scans that
select a metric or a time range read few row groups; the date partition
prunes whole days.  Rewriting a day replaces only that day's partition.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.series import SERIES, label_key
from fleetscope.operators.timeseries import dedupe_samples, prepare


def write_samples(samples: DataFrame, path: str) -> None:
    """Store samples by ``date``; a rerun overwrites only the dates it holds."""
    write_by_date(samples, path, "ts", ["metric", "instance", label_key("labels"), "ts"])


def write_by_date(rows: DataFrame, path: str, at: str, order) -> None:
    """Store rows by the UTC date of column ``at``, each file sorted by ``order``.

    Rebalancing gives a small day one task and splits a large one over many.
    """
    d = rows.withColumn("date", F.to_date(F.col(at)))
    d = d.hint("rebalance", F.col("date")).sortWithinPartitions("date", *order)
    d.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def read_samples(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Stored samples with ``start <= ts < end`` (either bound optional).

    The bounds also prune the date partitions.
    """
    return _between(spark.read.parquet(path), start, end)


def _between(df: DataFrame, start, end) -> DataFrame:
    if start is not None:
        s = F.lit(start).cast("timestamp")
        df = df.filter((F.col("date") >= F.to_date(s)) & (F.col("ts") >= s))
    if end is not None:
        e = F.lit(end).cast("timestamp")
        df = df.filter((F.col("date") <= F.to_date(e)) & (F.col("ts") < e))
    return df


def save_by_series(samples: DataFrame, table: str, folder: str, buckets: int) -> None:
    """Save deduplicated samples as a new ``table`` in ``folder``, in buckets by series within each date.

    Operators that work series by series, such as ``counter_rate``, then need no
    shuffle, however often they read the table.  A task reads one bucket of
    all chosen dates, so take as many buckets as keep that within its memory.
    Fails if the table exists.
    """
    rows = dedupe_samples(samples).withColumn("date", F.to_date("ts")).repartition(buckets, *SERIES)
    stored = rows.sortWithinPartitions("date", *SERIES, "ts").write.partitionBy("date").bucketBy(buckets, *SERIES)
    stored.sortBy(*SERIES, "ts").option("path", folder).saveAsTable(table)


def read_by_series(spark: SparkSession, table: str, start=None, end=None) -> DataFrame:
    """Samples of a table by ``save_by_series`` with ``start <= ts < end``; reads the needed dates alone."""
    return _between(spark.table(table), start, end).select(*SERIES, "ts", "value")


def load_samples(arrived: DataFrame, folder: str) -> DataFrame:
    """Merge newly arrived samples into the history in ``folder``; returns metric, added, lowered.

    The history keeps the smallest value of every series and ts (NaN counts as
    greatest).  ``added`` counts new series and ts, ``lowered`` values that a
    smaller one replaced.  Only the dates that the samples touch are written,
    as new folders next to the old ones.  A last small file publishes them, so
    a failed load changes nothing, and a repeated load finds nothing to do.
    """
    spark = arrived.sparkSession
    new = prepare(arrived).withColumn("date", F.to_date("ts"))
    dates = [r.date for r in new.select("date").distinct().collect()]
    if not dates:
        return spark.createDataFrame([], "metric string, added long, lowered long")
    number = _published_dates(spark, folder).agg(F.coalesce(F.max("number"), F.lit(-1))).first()[0] + 1
    key = [*SERIES, "ts", "date"]
    rows = new.select(*key, F.col("value").alias("new"), F.lit(None).cast("double").alias("old"))
    held = _history_of(spark, folder, dates)
    if held is not None:
        rows = rows.unionByName(held.select(*key, F.lit(None).cast("double").alias("new"), F.col("value").alias("old")))
    merged = rows.groupBy(*key).agg(F.min("new").alias("new"), F.min("old").alias("old"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new") < F.col("old"), "lowered")
    merged = merged.select(*key, F.least("new", "old").alias("value"), change.alias("change"))
    merged = merged.hint("rebalance", F.col("date")).sortWithinPartitions("date", "metric", "instance", "ts")
    merged.write.mode("overwrite").partitionBy("date").parquet(f"{folder}/days/number={number}")
    published = spark.createDataFrame([(number, d) for d in dates], "number long, date date")
    published.coalesce(1).write.mode("append").parquet(f"{folder}/published")
    written = spark.read.parquet(f"{folder}/days/number={number}")
    return written.groupBy("metric").agg(F.count_if(F.col("change") == "added").alias("added"), F.count_if(F.col("change") == "lowered").alias("lowered"))


def _published_dates(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, f"{folder}/published", "number long, date date")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet files in ``path``, or no rows where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def load_numbers(spark: SparkSession, folder: str) -> set[int]:
    """Numbers of the loads that ``load_samples`` has published in ``folder``."""
    return {r.number for r in _published_dates(spark, folder).select("number").distinct().collect()}


def read_loads(spark: SparkSession, folder: str, numbers) -> DataFrame:
    """The dates that some loads touched, as each ``number`` left them; ``change`` marks the samples it added or lowered."""
    paths = [f"{folder}/days/number={n}" for n in sorted(numbers)]
    return spark.read.option("basePath", f"{folder}/days").parquet(*paths)


def _history_of(spark: SparkSession, folder: str, dates=None) -> DataFrame | None:
    newest = _published_dates(spark, folder).groupBy("date").agg(F.max("number").alias("number")).collect()
    paths = [f"{folder}/days/number={r.number}/date={r.date}" for r in newest if dates is None or r.date in dates]
    return spark.read.option("basePath", f"{folder}/days").parquet(*paths) if paths else None


def read_loaded(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """History written by ``load_samples``, optionally for the dates from ``start`` to ``end`` alone.

    Rows are sorted by metric within a date, so a filter on the metric reads few of them.
    """
    dates = [r.date for r in _published_dates(spark, folder).select("date").distinct().collect()]
    chosen = [d for d in dates if (start is None or d >= start) and (end is None or d <= end)]
    found = _history_of(spark, folder, chosen)
    found = _history_of(spark, folder).limit(0) if found is None else found
    return found.select(*SERIES, "ts", "value")
