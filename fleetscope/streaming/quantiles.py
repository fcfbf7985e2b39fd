"""Latency quantiles over sliding windows, kept up to date by the stream.

Samples are stored by five-minute slices of event time.  A micro-batch touches
the windows that its samples fall into; only these are computed again, from the
slices that they need.  Late samples go to a part of their own, and correct
their windows like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.operators import histograms as H
from fleetscope.operators import timeseries as ts
from fleetscope.plans.latency import merged_bucket_rates
from fleetscope.streaming import batches

SLICE_S = 300


def _slice(seconds) -> F.Column:
    return F.floor(seconds / SLICE_S).cast("long")


def refresh_quantiles(folder: str, range_s: int = 300, step_s: int = 60, q: float = 0.99, lateness_s: int = 3600):
    """Handler of micro-batches of latency bucket samples.

    Under ``folder`` it keeps ``samples`` (in parts ``late=false`` and
    ``late=true``), ``clock`` (latest event time of each batch) and
    ``quantiles``: cluster, request_type, t (window end) and the quantile.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clocks = batches.read_or_none(spark, f"{folder}/clock")
        clock = None if clocks is None else clocks.filter(F.col("batch") < batch_id).agg(F.max("ts")).first()[0]
        late = F.lit(False) if clock is None else F.col("ts") < F.lit(clock) - F.expr(f"INTERVAL {lateness_s} SECONDS")
        batches.write_batch(batch.withColumn("late", late).withColumn("slice", _slice(F.unix_seconds("ts"))),
                            f"{folder}/samples", batch_id, "late", "slice")
        batches.write_batch(batch.agg(F.max("ts").alias("ts")), f"{folder}/clock", batch_id)
        seconds = F.unix_micros("ts") / 1_000_000
        first, last = F.ceil(seconds / step_s), F.floor((seconds + range_s) / step_s)
        touched = sorted(r.t * step_s for r in batch.select(F.explode(F.sequence(first, last)).alias("t")).distinct().collect())
        if not touched:
            return
        needed = sorted({s for t in touched for s in range((t - range_s) // SLICE_S, t // SLICE_S + 1)})
        rows = spark.read.parquet(f"{folder}/samples").filter((F.col("batch") <= batch_id) & F.col("slice").isin(needed))
        grid = ts.Grid(touched[0] * ts.MICROS, touched[-1] * ts.MICROS, step_s * ts.MICROS)
        merged = merged_bucket_rates(ts.dedupe_samples(rows.drop("batch", "late", "slice")), grid, ["cluster", "request_type"], range_s)
        windows = spark.createDataFrame([(t,) for t in touched], "t long").select(F.timestamp_seconds("t").alias("t"))
        merged = merged.join(F.broadcast(windows), "t")
        batches.write_batch(H.histogram_quantile(merged, [q], ["cluster", "request_type", "t"], value="rate", name="latency_us"),
                            f"{folder}/quantiles", batch_id)

    return handle


def current_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """The latest result of every window."""
    written = spark.read.parquet(f"{folder}/quantiles")
    newest = F.max("batch").over(Window.partitionBy("t"))
    return written.withColumn("newest", newest).filter("batch = newest").drop("batch", "newest")
