"""Condensed cluster view: summary tiles by a chosen topology level.

Reports take ``by`` (cluster, dc, rack or instance) and a range; the grid is
the dashboard grid.  Summary tiles carry severity bands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.series import label
from fleetscope.operators import timeseries as ts
from fleetscope.operators import vectors as V
from fleetscope.plans.common import DASHBOARD_GRID as GRID
from fleetscope.plans.common import LOOKBACK_S, named_by, samples
from fleetscope.plans.overview import sum_by

COMPACTIONS = "db_compaction_completed_tasks"


def nodes_up_down(spark: SparkSession, samples_df: DataFrame, grid: ts.Grid = GRID) -> DataFrame:
    """Nodes exposing completed compactions (or 0), and 1 when no node has a rate."""
    s = ts.dedupe_samples(ts.select_series(samples_df, COMPACTIONS))
    a = ts.align_to_grid(s, grid, LOOKBACK_S)
    counts = a.groupBy("t").agg(F.count(F.lit(1)).cast("double").alias("value"))
    up = V.or_default(counts, grid.to_df(spark), [], 0.0)
    down_steps = V.absent(ts.counter_rate(s, grid, 300.0), grid.to_df(spark)).select("t", F.lit(1).alias("down"))
    out = up.join(down_steps, "t", "left")
    return out.select("t", F.col("value").cast("long").alias("up"), F.coalesce("down", F.lit(0)).alias("down"))


def run_nodes_up_down(spark: SparkSession, base: str) -> DataFrame:
    return nodes_up_down(spark, samples(spark, base))


DROPPED = "db_dropped_message_dropped_total"
#: Tile, kind of rate and severity thresholds of each metric.
TILES = {
    COMPACTIONS: ("compactions", "rate", None),
    "db_jvm_gc_time_total": ("gc_time_ms", "rate", None),
    "db_client_request_latency_total": ("requests", "irate", None),
    DROPPED: ("dropped_mutations", "irate", (30, 300)),
    "db_client_request_timeouts_total": ("timeouts", "irate", (100, 300)),
    "db_storage_total_hints_total": ("stored_hints", "irate", (1000, 30000)),
}


def activity_summary(samples_df: DataFrame, grid: ts.Grid = GRID, by: str = "cluster",
                     range_s: float = 300.0) -> DataFrame:
    """Summary tiles per level: compaction and GC time rates, request, dropped
    mutation, timeout and stored hint activity, each with its severity band."""

    rates, latest = ({m: t for m, t in TILES.items() if t[1] == kind} for kind in ("rate", "irate"))
    series = lambda tiles: ts.dedupe_samples(ts.select_series(samples_df, list(tiles)))
    found = ts.counter_rate(series(rates), grid, range_s).unionByName(ts.counter_irate(series(latest), grid, range_s))
    found = found.filter((F.col("metric") != DROPPED) | (label("message_type") == "mutation"))
    found = sum_by(found, [by, "metric"])
    band = F.lit(None).cast("string")
    for metric, (_, _, thresholds) in TILES.items():
        if thresholds:
            band = F.when(F.col("metric") == metric, V.classify(F.col("value"), thresholds)).otherwise(band)
    tile = named_by("metric", {metric: name for metric, (name, *_) in TILES.items()})
    return found.select(F.col(by).alias("level_value"), tile.alias("tile"), "t", "value", band.alias("band"))


def run_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    return activity_summary(samples(spark, base))


def requests_served(samples_df: DataFrame, grid: ts.Grid = GRID, by: str = "cluster",
                    range_s: float = 300.0) -> DataFrame:
    req = ts.counter_irate(ts.dedupe_samples(ts.select_series(samples_df, "db_client_request_latency_total")),
                           grid, range_s)
    req = sum_by(req, [by, "request_type"]).withColumn("measure", F.lit("requests"))
    cli = ts.align_to_grid(
        ts.dedupe_samples(ts.select_series(samples_df, "db_client_connected_native_clients")), grid, LOOKBACK_S)
    cli = sum_by(cli, [by]).withColumn("measure", F.lit("clients")).withColumn(
        "request_type", F.lit(None).cast("string"))
    out = req.unionByName(cli)
    return out.select(F.col(by).alias("level_value"), "measure", "request_type", "t", "value")


def run_requests_served(spark: SparkSession, base: str) -> DataFrame:
    return requests_served(samples(spark, base))


MEMTABLE_SIZES = {"db_table_memtable_off_heap_size": "memtable_off_heap_bytes", "db_table_memtable_on_heap_size": "memtable_on_heap_bytes"}
FLUSHES = {"db_table_memtable_switch_count_total": "memtable_flushes", "db_table_pending_flushes_total": "pending_flushes"}
BACKGROUND_RATES = {
    "db_compaction_bytes_compacted_total": "compaction_bytes_written",
    "db_compaction_pending_tasks": "compaction_pending_tasks",
    COMPACTIONS: "compaction_completed_tasks",
    "db_streaming_incoming_bytes_total": "streaming_incoming_bytes",
    "db_streaming_outgoing_bytes_total": "streaming_outgoing_bytes",
}


def condensed_storage(samples_df: DataFrame, grid: ts.Grid = GRID, by: str = "cluster",
                      range_s: float = 300.0) -> DataFrame:
    """Memtable sizes and flushes, compaction bytes and pending tasks, streaming bytes."""

    series = lambda names: ts.dedupe_samples(ts.select_series(samples_df, list(names)))
    found = ts.align_to_grid(series(MEMTABLE_SIZES), grid, LOOKBACK_S).unionByName(
        ts.sample_idelta(series(FLUSHES), grid, range_s)).unionByName(ts.counter_irate(series(BACKGROUND_RATES), grid, range_s))
    measure = named_by("metric", MEMTABLE_SIZES | FLUSHES | BACKGROUND_RATES)
    return sum_by(found, [by, "metric"]).select(F.col(by).alias("level_value"), measure.alias("measure"), "t", "value")


def run_condensed_storage_reports(spark: SparkSession, base: str) -> DataFrame:
    return condensed_storage(samples(spark, base))


BACKLOG = {
    "hints": "db_storage_total_hints_in_progress_total",
    "compactions": "db_compaction_pending_tasks",
    "flushes": "db_table_pending_flushes_total",
    "tasks": "db_thread_pools_pending_tasks",
}


def maintenance_backlog(samples_df: DataFrame, grid: ts.Grid = GRID) -> DataFrame:
    """Unfinished background work of the fleet and per cluster, dc, rack and node, from one scan."""
    levels = ts.dedupe_samples(samples_df.filter(F.col("metric").isin(*BACKLOG.values())))
    levels = ts.align_to_grid(levels, grid, LOOKBACK_S).filter(~F.isnan("value"))
    measured = levels.select("cluster", "dc", "rack", "instance", "t", *[
        F.when(F.col("metric") == metric, F.col("value")).alias(name) for name, metric in BACKLOG.items()])
    return V.nested_totals(measured, list(BACKLOG))


def run_maintenance_backlog(spark: SparkSession, base: str) -> DataFrame:
    return maintenance_backlog(samples(spark, base, "further_samples"))
