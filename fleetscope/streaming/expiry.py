"""Live report of series that fell silent.

A session is a stretch of samples of one series without a gap longer than
``gap_s``.  Sessions that a new sample can still extend are the stream's state.
After every micro-batch the report gets the sessions that the batch changed and
those that its clock, the latest event time so far, turned into gone ones.
Sessions that ended longer ago than the gap and the lateness together leave
the state.  A sample that comes later still is kept as a session of its own,
and :func:`current_sessions` joins it to its neighbours, so no sample is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.series import label_key
from fleetscope.streaming import batches

SERIES = ["metric", "cluster", "dc", "rack", "instance", "labels_json"]


def merge_sessions(sessions: DataFrame, gap_s: int = 300) -> DataFrame:
    """Join the sessions of a series that lie within ``gap_s`` of each other.

    ``touched`` and ``gone`` say whether a new sample took part, and whether
    the whole session had been reported as gone.
    """
    order = Window.partitionBy(*SERIES).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (F.unix_micros("start") - F.unix_micros(reached) > gap_s * 1_000_000)
    numbered = sessions.withColumn("first", apart.cast("int")).withColumn("number", F.sum("first").over(order))
    return numbered.groupBy(*SERIES, "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.bool_or("touched").alias("touched"), F.bool_and("gone").alias("gone")).drop("number")


def report_silence(folder: str, gap_s: int = 300, lateness_s: int = 3600):
    """Handler of micro-batches of samples.

    Under ``folder`` it keeps ``report`` (sessions as they change, with
    ``gone``), ``finished`` (sessions that left the state) and the state itself.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select(*SERIES[:-1], F.to_json(label_key("labels")).alias("labels_json"), F.col("ts").alias("start"), F.col("ts").alias("end"),
                           F.lit(True).alias("touched"), F.lit(False).alias("gone")).dropna(subset=["start"]).distinct()
        open_before = batches.read_state(spark, f"{folder}/state", batch_id)
        known = new if open_before is None else new.unionByName(open_before.filter("not expired").drop("expired", "reported"))
        merged = merge_sessions(known, gap_s)
        clock = known.agg(F.max("end")).first()[0]
        if clock is None:
            return
        silent = lambda seconds: F.col("end") < F.lit(clock) - F.expr(f"INTERVAL {seconds} SECONDS")
        marked = merged.withColumn("reported", F.col("touched") | (silent(gap_s) & ~F.col("gone"))).withColumn(
            "gone", silent(gap_s)).withColumn("expired", silent(gap_s + lateness_s)).withColumn("touched", F.lit(False))
        batches.write_state(marked, f"{folder}/state", batch_id)
        written = batches.read_state(spark, f"{folder}/state")
        batches.write_batch(written.filter("reported").select(*SERIES, "start", "end", "gone"), f"{folder}/report", batch_id)
        batches.write_batch(written.filter("expired").select(*SERIES, "start", "end"), f"{folder}/finished", batch_id)

    return handle


def current_sessions(spark: SparkSession, folder: str, gap_s: int = 300) -> DataFrame:
    """All sessions so far with ``gone``, right after any micro-batch."""
    state = batches.read_state(spark, f"{folder}/state")
    clock = state.agg(F.max("end")).first()[0]
    finished = spark.read.parquet(f"{folder}/finished").drop("batch")
    known = state.filter("not expired").select(finished.columns).unionByName(finished)
    merged = merge_sessions(known.withColumns({"touched": F.lit(False), "gone": F.lit(False)}), gap_s).drop("touched")
    return merged.withColumn("gone", F.col("end") < F.lit(clock) - F.expr(f"INTERVAL {gap_s} SECONDS"))
