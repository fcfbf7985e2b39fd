"""Cluster overview reports: throughput, errors, node health, storage, resources.

Every report works on all clusters, data centres and nodes at once and returns
a long table keyed by its labels and the grid time ``t``.  Rates of counters
are always taken per series before any sum, so one node's restart never
corrupts a cluster total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import ieee
from fleetscope.functions.series import label
from fleetscope.operators import timeseries as ts
from fleetscope.operators import vectors as V
from fleetscope.plans.common import DASHBOARD_GRID as GRID
from fleetscope.plans.common import LOOKBACK_S, named_by, samples, series

SUB_RANGE_S = 60.0
SUB_RES_S = 30.0


def sum_by(v: DataFrame, by, value: str = "value", name: str = "value") -> DataFrame:
    """Sum a vector per ``t`` and ``by`` labels."""
    by = list(by)
    return v.select(*[label(b).alias(b) for b in by], "t", value).groupBy(*by, "t").agg(F.sum(value).alias(name))


def sub_rate(s: DataFrame, grid: ts.Grid = GRID) -> DataFrame:
    """``rate(x[1m:30s])`` per series."""
    return ts.subquery(s, grid, "rate", SUB_RANGE_S, SUB_RES_S, LOOKBACK_S)


def request_throughput(samples_df: DataFrame, grid: ts.Grid = GRID) -> DataFrame:
    s = ts.dedupe_samples(ts.select_series(samples_df, "db_client_request_latency_total"))
    return sum_by(sub_rate(s, grid), ["cluster", "request_type"], name="rps")


def run_request_throughput(spark: SparkSession, base: str) -> DataFrame:
    return request_throughput(samples(spark, base)).select("cluster", "request_type", "t", "rps")


def run_request_errors(spark: SparkSession, base: str) -> DataFrame:
    metrics = {"db_client_request_failures_total": "failures", "db_client_request_timeouts_total": "timeouts"}
    s = series(spark, base, list(metrics))
    r = sub_rate(s)
    measure = F.when(F.col("metric") == "db_client_request_failures_total", "failures").otherwise("timeouts")
    r = r.select("cluster", label("request_type").alias("request_type"), measure.alias("measure"), "t", "value")
    return r.groupBy("cluster", "request_type", "measure", "t").agg(F.sum("value").alias("rate"))


def read_write_mix(throughput: DataFrame) -> DataFrame:
    """read / (read + write) per cluster, where both have a value; 0/0 is NaN."""
    rd = F.when(F.col("request_type") == "read", F.col("rps"))
    wr = F.when(F.col("request_type") == "write", F.col("rps"))
    g = throughput.groupBy("cluster", "t").agg(F.sum(rd).alias("r"), F.sum(wr).alias("w"))
    g = g.filter(F.col("r").isNotNull() & F.col("w").isNotNull())
    return g.select("cluster", "t", ieee.div(F.col("r"), F.col("r") + F.col("w")).alias("read_share"))


def run_read_write_mix(spark: SparkSession, base: str) -> DataFrame:
    return read_write_mix(request_throughput(samples(spark, base)))


def pool_activity(samples_df: DataFrame, pool: str, grid: ts.Grid = GRID) -> DataFrame:
    """Per instance and t: 1 when the pool's completed-task count changed in ``[2m:30s]``."""
    s = ts.dedupe_samples(
        ts.select_series(samples_df, "db_thread_pools_completed_tasks_total", [("pool_name", "=", pool)])
    )
    c = ts.subquery(s, grid, "changes", 120.0, SUB_RES_S, LOOKBACK_S)
    g = c.groupBy("cluster", "dc", "instance", "t").agg(F.max("value").alias("m"))
    return g.select("cluster", "dc", "instance", "t", F.when(F.col("m") > 0, 1).otherwise(0).alias("up"))


def run_node_status(spark: SparkSession, base: str) -> DataFrame:
    return pool_activity(samples(spark, base), "gossip_stage").select("cluster", "instance", "t", "up")


def node_counts(samples_df: DataFrame, grid: ts.Grid = GRID) -> DataFrame:
    """Nodes reporting anything, with native-protocol activity and with gossip activity."""
    # An instance reports at t when any of its series has a sample in the lookback;
    # its distinct sample times stand in for all of its series.
    presence = samples_df.select("cluster", "dc", "rack", "instance", "ts").distinct().select(
        F.lit("").alias("metric"), "cluster", "dc", "rack", "instance",
        F.array().cast("array<struct<key:string,value:string>>").alias("lkey"), "ts", F.lit(1.0).alias("value"),
    )
    rep = ts.align_to_grid(ts.by_series(presence), grid, LOOKBACK_S).select("cluster", "dc", "instance", "t")
    rep = rep.withColumn("kind", F.lit("reporting"))
    gossip = pool_activity(samples_df, "gossip_stage", grid).filter("up = 1").select(
        "cluster", "dc", "instance", "t", F.lit("gossip").alias("kind"))
    native = pool_activity(samples_df, "native_transport_requests", grid).filter("up = 1").select(
        "cluster", "dc", "instance", "t", F.lit("native").alias("kind"))
    allk = rep.unionByName(gossip).unionByName(native)
    g = allk.groupBy("cluster", "dc", "t").agg(
        F.count_distinct(F.when(F.col("kind") == "reporting", F.col("instance"))).alias("reporting"),
        F.count_distinct(F.when(F.col("kind") == "native", F.col("instance"))).alias("native"),
        F.count_distinct(F.when(F.col("kind") == "gossip", F.col("instance"))).alias("gossip"),
    )
    return g.filter(F.col("reporting") > 0)


def run_node_counts(spark: SparkSession, base: str) -> DataFrame:
    return node_counts(samples(spark, base)).select("cluster", "dc", "t", "reporting", "native", "gossip")


def disk_fullness(samples_df: DataFrame, at: ts.Grid) -> DataFrame:
    """1 - free / (used + reserved + free) per node and mount at one time, fullest first."""
    s = ts.dedupe_samples(ts.select_series(samples_df, "collectd_df_df_complex"))
    a = ts.align_to_grid(s, at, LOOKBACK_S)
    a = a.select("instance", label("df").alias("df"), label("type").alias("type"), "value").filter(
        ~F.col("df").contains("lxcfs")
    )

    def part(kind):
        return F.sum(F.when(F.col("type") == kind, F.col("value")))

    g = a.groupBy("instance", "df").agg(part("free").alias("free"), part("used").alias("used"),
                                         part("reserved").alias("reserved"))
    g = g.filter(F.col("free").isNotNull() & F.col("used").isNotNull() & F.col("reserved").isNotNull())
    full = F.lit(1.0) - ieee.div(F.col("free"), F.col("used") + F.col("reserved") + F.col("free"))
    out = g.select("instance", "df", full.alias("fullness"))
    out = out.withColumn("band", V.classify(F.col("fullness"), [0.5, 0.75]))
    return out.orderBy(F.isnan("fullness").asc(), F.col("fullness").desc(), "instance", "df")


def run_disk_fullness(spark: SparkSession, base: str) -> DataFrame:
    last = ts.Grid(GRID.end_us, GRID.end_us, GRID.step_us)
    return disk_fullness(samples(spark, base), last).select("instance", "df", "fullness", "band")


def _two_metric_sum(spark, base, metrics: dict, by) -> DataFrame:
    s = series(spark, base, list(metrics))
    a = ts.align_to_grid(s, GRID, LOOKBACK_S)
    a = a.select("metric", *[label(b).alias(b) for b in by], "t", "value")
    aggs = [F.sum(F.when(F.col("metric") == m, F.col("value"))).alias(n) for m, n in metrics.items()]
    return a.groupBy(*by, "t").agg(*aggs)


def run_data_size(spark: SparkSession, base: str) -> DataFrame:
    metrics = {"db_table_live_disk_space_used_total": "live_bytes", "db_table_total_disk_space_used_total": "total_bytes"}
    return _two_metric_sum(spark, base, metrics, ["cluster"]).select("cluster", "t", "live_bytes", "total_bytes")


def run_sstable_counts(spark: SparkSession, base: str) -> DataFrame:
    a = ts.align_to_grid(series(spark, base, "db_table_live_ss_table_count"), GRID, LOOKBACK_S)
    x = ieee.nan_free(F.col("value"))
    null = F.lit(None).cast("string")
    scopes = F.explode(F.array(
        F.struct(F.lit("table").alias("scope"), label("keyspace").alias("keyspace"), label("table").alias("table")),
        F.struct(F.lit("cluster").alias("scope"), null.alias("keyspace"), null.alias("table")),
    ))
    g = a.select("cluster", "t", "value", x.alias("x"), scopes.alias("g")).groupBy(
        F.col("g.scope").alias("scope"), "cluster", F.col("g.keyspace").alias("keyspace"),
        F.col("g.table").alias("table"), "t",
    ).agg(F.when(F.count("value") > 0, F.coalesce(F.max("x"), F.lit(ieee.NAN))).alias("max"))
    return g.select("scope", "cluster", "keyspace", "table", "t", "max")


def run_pending_compactions(spark: SparkSession, base: str) -> DataFrame:
    a = ts.align_to_grid(series(spark, base, "db_table_pending_compactions"), GRID, LOOKBACK_S)
    return band(a).select("cluster", "t", "min", "avg", "max")


POOL_LEVELS = {"db_thread_pools_pending_tasks": "pending", "db_thread_pools_active_tasks": "active"}


def run_thread_pools(spark: SparkSession, base: str) -> DataFrame:
    levels = sum_by(ts.align_to_grid(series(spark, base, list(POOL_LEVELS)), GRID), ["cluster", "pool_name", "metric"])
    blocked = sum_by(sub_rate(series(spark, base, "db_thread_pools_total_blocked_tasks_total")), ["cluster", "pool_name"])
    out = levels.withColumn("measure", named_by("metric", POOL_LEVELS)).drop("metric").unionByName(
        blocked.withColumn("measure", F.lit("blocked")))
    return out.select("cluster", "pool_name", "measure", "t", "value")


def run_dropped_messages(spark: SparkSession, base: str) -> DataFrame:
    r = sub_rate(series(spark, base, "db_dropped_message_dropped_total"))
    return sum_by(r, ["cluster", "message_type"], name="rate").select("cluster", "message_type", "t", "rate")


def band(v: DataFrame, by=("cluster",), value: str = "value") -> DataFrame:
    """min, avg and max of per-node values per ``by`` and t.

    NaN values are left out; a step where every value is NaN (such as 0/0
    from a silent node) gives NaN, not null, so the step keeps its row.
    """
    by = list(by)
    x = ieee.nan_free(F.col(value))
    seen = F.count(F.col(value)) > 0

    def keep_nan(agg):
        return F.when(seen, F.coalesce(agg, F.lit(ieee.NAN)))

    return v.groupBy(*by, "t").agg(keep_nan(F.min(x)).alias("min"), keep_nan(F.avg(x)).alias("avg"),
                                   keep_nan(F.max(x)).alias("max"))


def cpu_busy(rates: DataFrame) -> DataFrame:
    """Per node 1 - idle / all, from per-mode CPU rates; needs both sums."""
    g = rates.select("cluster", "instance", label("type").alias("type"), "t", "value").groupBy(
        "cluster", "instance", "t"
    ).agg(F.sum(F.when(F.col("type") == "idle", F.col("value"))).alias("idle"), F.sum("value").alias("all"))
    g = g.filter(F.col("idle").isNotNull() & F.col("all").isNotNull())
    return g.select("cluster", "instance", "t", (F.lit(1.0) - ieee.div(F.col("idle"), F.col("all"))).alias("value"))


def run_cluster_cpu(spark: SparkSession, base: str) -> DataFrame:
    busy = cpu_busy(sub_rate(series(spark, base, "collectd_cpu_total")))
    return band(busy).select("cluster", "t", "min", "avg", "max")


def run_gc_throughput(spark: SparkSession, base: str) -> DataFrame:
    per = sum_by(sub_rate(series(spark, base, "db_jvm_gc_time_total")), ["cluster", "instance"])
    per = per.withColumn("value", F.lit(1.0) - F.col("value") / 1000.0)
    return band(per).select("cluster", "t", "min", "avg", "max")


def run_heap_usage(spark: SparkSession, base: str) -> DataFrame:
    s = series(spark, base, ["db_jvm_memory_used", "db_jvm_memory_max"], [("memory_type", "=", "heap")])
    a = ts.align_to_grid(s, GRID, LOOKBACK_S)
    used = F.when(F.col("metric") == "db_jvm_memory_used", ieee.nan_free(F.col("value")))
    limit = F.when(F.col("metric") == "db_jvm_memory_max", ieee.nan_free(F.col("value")))
    g = a.groupBy("cluster", "t").agg(
        F.min(used).alias("min"), F.avg(used).alias("avg"), F.max(used).alias("max"),
        F.min(limit).alias("min_limit"), F.count(used).alias("_n"),
    )
    return g.filter(F.col("_n") > 0).select("cluster", "t", "min", "avg", "max", "min_limit")


NODE_LEVELS = {"collectd_load_shortterm": "load1", "collectd_memory": "memory_used"}
NODE_RATES = {
    "collectd_disk_disk_octets_read_total": "disk_read_bytes",
    "collectd_disk_disk_octets_write_total": "disk_write_bytes",
    "collectd_interface_if_octets_rx_total": "network_rx_bytes",
    "collectd_interface_if_octets_tx_total": "network_tx_bytes",
    "db_jvm_gc_time_total": "gc_time_ms",
}


def run_cluster_resource_bands(spark: SparkSession, base: str) -> DataFrame:
    """Per cluster bands across nodes of load, memory used, disk and network byte
    rates and GC time rate; one scan for the levels and one for the rates."""
    levels = ts.align_to_grid(series(spark, base, list(NODE_LEVELS)), GRID)
    levels = levels.filter((F.col("metric") != "collectd_memory") | (label("memory") == "used"))
    rates = sub_rate(series(spark, base, list(NODE_RATES)))
    nodes = [sum_by(v, ["cluster", "instance", "metric"]) for v in (levels, rates)]
    bands = band(nodes[0].unionByName(nodes[1]), ["cluster", "metric"])
    return bands.select("cluster", named_by("metric", NODE_LEVELS | NODE_RATES).alias("measure"), "t", "min", "avg", "max")


def cluster_memory(samples_df: DataFrame, grid: ts.Grid = GRID) -> DataFrame:
    """Smallest node total (``min_total``) and largest node amount of each memory kind (``max_kind``).

    Each node's amounts are added up once per kind and once over all kinds
    (null ``memory``) in the same aggregation.
    """
    a = ts.align_to_grid(ts.dedupe_samples(ts.select_series(samples_df, "collectd_memory")), grid, LOOKBACK_S)
    kinds = F.explode(F.array(label("memory"), F.lit(None).cast("string")))
    nodes = a.select("cluster", "dc", "rack", "instance", "t", "value", kinds.alias("memory")).groupBy(
        "cluster", "dc", "rack", "instance", "memory", "t").agg(ieee.nan_free(F.sum("value")).alias("x"))
    total = F.col("memory").isNull()
    g = nodes.groupBy("cluster", "memory", "t").agg(F.when(total, F.min("x")).otherwise(F.max("x")).alias("value"))
    return g.filter(F.col("value").isNotNull()).select(
        "cluster", F.when(total, "min_total").otherwise("max_kind").alias("measure"), "memory", "t", "value")


def run_cluster_memory(spark: SparkSession, base: str) -> DataFrame:
    return cluster_memory(samples(spark, base))


def run_gc_time(spark: SparkSession, base: str) -> DataFrame:
    """Band of collection milliseconds per second over single collectors, not over nodes."""
    return V.spread(sub_rate(series(spark, base, "db_jvm_gc_time_total"))).select("cluster", "t", "min", "avg", "max")


def run_hints_in_progress(spark: SparkSession, base: str) -> DataFrame:
    """Hints being handed off; the metric is a level although its name ends like a counter's."""
    s = series(spark, base, "db_storage_total_hints_in_progress_total", table="further_samples")
    return sum_by(ts.align_to_grid(s, GRID, LOOKBACK_S), ["cluster"], name="hints").select("cluster", "t", "hints")


COORDINATION_ERRORS = {
    "db_client_request_unavailables_total": "unavailables",
    "db_client_request_unfinished_commit_total": "unfinished_commits",
    "db_client_request_condition_not_met_total": "conditions_not_met",
    "db_client_request_contention_histogram_total": "contention",
}


def run_coordination_errors(spark: SparkSession, base: str) -> DataFrame:
    r = sub_rate(series(spark, base, list(COORDINATION_ERRORS), table="further_samples"))
    g = sum_by(r, ["cluster", "request_type", "metric"], name="rate")
    return g.select("cluster", "request_type", named_by("metric", COORDINATION_ERRORS).alias("measure"), "t", "rate")


PROCESS_IO = {
    "collectd_processes_disk_octets_read_total": "read",
    "collectd_processes_disk_octets_write_total": "write",
}


def run_process_disk_io(spark: SparkSession, base: str) -> DataFrame:
    """Band of disk bytes per second over single process groups, not over nodes."""
    g = V.spread(sub_rate(series(spark, base, list(PROCESS_IO), table="further_samples")), ["cluster", "metric"])
    return g.select("cluster", named_by("metric", PROCESS_IO).alias("direction"), "t", "min", "avg", "max")
