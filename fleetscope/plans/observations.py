"""Jobs over raw request events and collector replies."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import observations as O
from fleetscope.operators.shaping import add_topology
from fleetscope.session import run_folder
from fleetscope.sources.tables import read_table

RATES_AT = datetime(2026, 2, 2, 12, 0, tzinfo=timezone.utc)


def events(spark: SparkSession, base: str) -> DataFrame:
    return O.dedupe_events(read_table(spark, base, "request_events"))


def run_summarize_observations(spark: SparkSession, base: str) -> DataFrame:
    s = O.summarize_observations(events(spark, base), 30, (35,))
    return s.select("host", "name", "window_start", "n", "count", "min", "max", "mean", "p50", "p99", "b35", "binf")


def run_event_latency_history(spark: SparkSession, base: str) -> DataFrame:
    """Hourly latency percentiles per cluster and timer, from stored five-minute summaries."""
    folder = run_folder(spark, "event_latency_history")
    summaries = O.summarize_latency(events(spark, base)).withColumn("day", F.to_date("window_start"))
    summaries.write.partitionBy("day").parquet(folder)
    stored = add_topology(spark.read.parquet(folder), read_table(spark, base, "fleet_nodes"))
    hourly = stored.withColumn("hour", F.date_trunc("hour", "window_start"))
    return O.latency_percentiles(hourly, ["cluster", "name", "hour"])


def run_meter_rates(spark: SparkSession, base: str) -> DataFrame:
    return O.meter_rates(events(spark, base), RATES_AT).select("host", "name", "mean", "m1", "m5", "m15")


def run_delivery_stats(spark: SparkSession, base: str) -> DataFrame:
    return O.delivery_stats(read_table(spark, base, "collector_replies"))


def run_custom_events(spark: SparkSession, base: str) -> DataFrame:
    r = read_table(spark, base, "collector_replies")
    tags = F.create_map(F.lit("host"), F.col("host"), F.lit("command"), F.col("command"))
    data = F.struct("reply_id", "conn_id", "reply")
    kind = F.when(O.is_error_reply(F.col("reply")), F.lit("LOG")).otherwise(F.lit("EVENT"))
    out = O.custom_events(r, F.lit("collector.reply"), F.col("ts"), tags, data, kind)
    return out.select("reply_id", "record_type", "record")
