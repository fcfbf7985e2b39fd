"""Series algebra over the stored sample history.

Each ``run_*`` function reads ``prom_samples`` from folder ``base``, selects
the series it needs (the metric predicate reaches the Parquet scan),
deduplicates them, and applies one operator on the standard dashboard grid.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import ieee
from fleetscope.functions.series import label, labels_text
from fleetscope.operators import timeseries as ts
from fleetscope.operators import vectors as V
from fleetscope.plans.common import DASHBOARD_GRID as GRID
from fleetscope.plans.common import LOOKBACK_S, aligned, samples, series
from fleetscope.session import run_folder
from fleetscope.sources.history import read_by_series, save_by_series

COUNTER = r".*(_total|_bucket)"


def _text(df: DataFrame) -> DataFrame:
    return df.withColumn("labels_text", labels_text("lkey"))


def counter_series(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated samples of every counter (``_total`` and ``_bucket``) metric."""
    s = samples(spark, base).filter(F.col("metric").endswith("_total") | F.col("metric").endswith("_bucket"))
    return ts.dedupe_samples(s)


def run_dedupe_samples(spark: SparkSession, base: str) -> DataFrame:
    d = ts.dedupe_samples(samples(spark, base), counts=True)
    return _text(d).select("metric", "instance", "labels_text", "ts", "value", "copies", "distinct_values")


def run_align_to_grid(spark: SparkSession, base: str) -> DataFrame:
    a = aligned(spark, base, "db_table_live_ss_table_count")
    return _text(a).select("instance", "labels_text", "t", "value")


def run_counter_rate(spark: SparkSession, base: str) -> DataFrame:
    r = ts.counter_rate(counter_series(spark, base), GRID, 300.0, name="rate")
    return _text(r).select("metric", "instance", "labels_text", "t", "rate")


def run_rates_of_stored_series(spark: SparkSession, base: str) -> DataFrame:
    """Save the samples by series, then compute every counter's rate from that table without a shuffle."""
    folder = run_folder(spark, "series_store")
    table = f"samples_{folder.rsplit('/', 1)[1]}"
    save_by_series(samples(spark, base), table, f"{folder}/samples", ts.series_partitions(spark))
    start, end = (datetime.fromtimestamp(us / ts.MICROS, timezone.utc) for us in (GRID.start_us, GRID.end_us))
    stored = read_by_series(spark, table, start - timedelta(seconds=300), end + timedelta(seconds=1))
    counters = stored.filter(F.col("metric").endswith("_total") | F.col("metric").endswith("_bucket"))
    return _text(ts.counter_rate(counters, GRID, 300.0, name="rate")).select("metric", "instance", "labels_text", "t", "rate")


def run_counter_irate(spark: SparkSession, base: str) -> DataFrame:
    r = ts.counter_irate(counter_series(spark, base), GRID, 300.0, name="irate")
    return _text(r).select("metric", "instance", "labels_text", "t", "irate")


def run_sample_idelta(spark: SparkSession, base: str) -> DataFrame:
    s = series(spark, base, ["db_table_pending_compactions", "db_client_request_latency_total"])
    r = ts.sample_idelta(s, GRID, 300.0, name="idelta")
    return _text(r).select("metric", "instance", "labels_text", "t", "idelta")


def run_value_changes(spark: SparkSession, base: str) -> DataFrame:
    s = series(spark, base, "db_thread_pools_completed_tasks_total")
    r = ts.value_changes(s, GRID, 120.0, name="changes")
    return _text(r).select("instance", "labels_text", "t", "changes")


def run_subquery_rate(spark: SparkSession, base: str) -> DataFrame:
    rate = ts.subquery(series(spark, base, "db_client_request_latency_total"), GRID, "rate", 60.0, 30.0)
    changes = ts.subquery(series(spark, base, "db_thread_pools_completed_tasks_total"), GRID, "changes", 120.0, 30.0)
    out = rate.withColumn("fn", F.lit("rate")).unionByName(
        changes.withColumn("value", F.col("value").cast("double")).withColumn("fn", F.lit("changes"))
    )
    return _text(out).select("metric", "instance", "labels_text", "fn", "t", "value")


def run_current_values(spark: SparkSession, base: str) -> DataFrame:
    c = ts.current_values(ts.dedupe_samples(samples(spark, base)))
    return _text(c).select("metric", "instance", "labels_text", "ts", "value")


def run_throttle_series(spark: SparkSession, base: str) -> DataFrame:
    t = ts.throttle_series(samples(spark, base), 300.0)
    return _text(t).select("metric", "instance", "labels_text", "window_start", "ts", "value")


def run_select_series(spark: SparkSession, base: str) -> DataFrame:
    matchers = [("request_type", "=~", "read|write"), ("le", "!=", "+Inf"), ("dc", "!~", "unknown.*")]
    s = ts.select_series(samples(spark, base), "db_client_request_latency_bucket", matchers)
    g = s.groupBy("metric", "cluster", "dc", "rack", "instance", "lkey").agg(F.count(F.lit(1)).alias("rows"))
    return _text(g).select("instance", "dc", "labels_text", "rows")


def run_label_values(spark: SparkSession, base: str) -> DataFrame:
    s = samples(spark, base)
    tables = ts.select_series(s, "db_table_live_ss_table_count")
    parts = [V.label_values(tables, "keyspace"), V.label_values(tables, "table")]
    parts += [V.label_values(ts.prepare(s), lbl) for lbl in ("cluster", "dc", "rack", "instance")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("label", "value")


def run_aggregate_vector(spark: SparkSession, base: str) -> DataFrame:
    a = aligned(spark, base, "db_table_pending_compactions")
    out = V.aggregate(a, ["cluster"], ("sum", "min", "max", "avg", "count"))
    return out.select("cluster", "t", "sum", "min", "max", "avg", "count")


def run_spread_band(spark: SparkSession, base: str) -> DataFrame:
    a = aligned(spark, base, "collectd_load_shortterm")
    return V.spread(a, ["cluster"]).select("cluster", "t", "min", "avg", "max")


def run_count_distinct_label(spark: SparkSession, base: str) -> DataFrame:
    a = aligned(spark, base, "collectd_cpu_total")
    return V.count_distinct_label(a, "cpu", ["instance"], "cores").select("instance", "t", "cores")


def run_topology_rollup(spark: SparkSession, base: str) -> DataFrame:
    at = ts.Grid.of("2026-02-02T12:00:00+00:00", "2026-02-02T12:00:00+00:00", 60)
    a = ts.align_to_grid(series(spark, base, "db_table_live_disk_space_used_total"), at, LOOKBACK_S)
    return V.topology_rollup(a).select("level", "value", "sum")


def run_vector_op(spark: SparkSession, base: str) -> DataFrame:
    used = aligned(spark, base, "db_jvm_memory_used")
    limit = aligned(spark, base, "db_jvm_memory_max")
    return _text(V.vector_op(used, limit, "/")).select("instance", "labels_text", "t", "value")


def _request_rates(spark, base, request_types, range_s=60.0):
    s = series(spark, base, "db_client_request_latency_total", [("request_type", "=~", request_types)])
    r = ts.counter_rate(s, GRID, range_s)
    by = ["cluster", "dc", "rack", "instance"]
    g = r.select(*by, label("request_type").alias("request_type"), "t", "value").groupBy(*by, "request_type", "t")
    g = g.agg(F.sum("value").alias("value"))
    return g.select(*by, F.array(F.struct(F.lit("request_type").alias("key"), F.col("request_type").alias("value")))
                    .alias("lkey"), "t", "value")


def run_vector_op_ignoring(spark: SparkSession, base: str) -> DataFrame:
    reads = _request_rates(spark, base, "read")
    both = _request_rates(spark, base, "read|write")
    by = ["cluster", "dc", "rack", "instance"]
    total = both.groupBy(*by, "t").agg(F.sum("value").alias("value")).withColumn(
        "lkey", F.array().cast("array<struct<key:string,value:string>>")
    )
    out = V.vector_op_ignoring(reads, total, "/", ["request_type"])
    return out.select("instance", "t", "value")


def _cpu_rates(spark, base, fn="rate", range_s=60.0):
    s = series(spark, base, "collectd_cpu_total")
    if fn == "rate":
        return ts.counter_rate(s, GRID, range_s)
    return ts.counter_irate(s, GRID, range_s)


def run_vector_op_group_left(spark: SparkSession, base: str) -> DataFrame:
    modes = _cpu_rates(spark, base, "rate", 60.0)
    per_core = modes.select("cluster", "dc", "rack", "instance", label("cpu").alias("cpu"), "t", "value")
    per_core = per_core.groupBy("cluster", "dc", "rack", "instance", "cpu", "t").agg(F.sum("value").alias("value"))
    per_core = per_core.withColumn("lkey", F.array(F.struct(F.lit("cpu").alias("key"), F.col("cpu").alias("value"))))
    out = V.vector_op_group_left(modes, per_core.drop("cpu"), "/", ["instance", "cpu"])
    return out.select("instance", label("cpu").alias("cpu"), label("type").alias("type"), "t", "value")


def run_or_default(spark: SparkSession, base: str) -> DataFrame:
    a = aligned(spark, base, "db_table_pending_compactions")
    counts = V.aggregate(a, ["cluster"], ("count",)).select("cluster", "t", F.col("count").cast("double").alias("value"))
    return V.or_default(counts, GRID.to_df(spark), ["cluster"], 0.0).select("cluster", "t", "value")


def run_absent_steps(spark: SparkSession, base: str) -> DataFrame:
    r = ts.counter_rate(series(spark, base, "db_thread_pools_completed_tasks_total"), GRID, 300.0)
    return V.absent(r, GRID.to_df(spark)).select("t", "value")


def run_scalar_op(spark: SparkSession, base: str) -> DataFrame:
    a = V.scalar_op(aligned(spark, base, "collectd_memory"), "*", 100.0)
    return _text(a).select("instance", "labels_text", "t", "value")


def run_compare_filter(spark: SparkSession, base: str) -> DataFrame:
    c = ts.value_changes(series(spark, base, "db_thread_pools_completed_tasks_total"), GRID, 120.0)
    c = c.withColumn("value", F.col("value").cast("double"))
    out = c.withColumn("kept", ieee.compare(F.col("value"), ">", 0.0))
    out = V.compare(out, ">", 0.0, as_bool=True).withColumnRenamed("value", "flag")
    return _text(out).select("instance", "labels_text", "t", "kept", "flag")


def run_classify_bands(spark: SparkSession, base: str) -> DataFrame:
    c = ts.current_values(series(spark, base, "db_table_pending_compactions"))
    per = c.groupBy("instance").agg(F.sum("value").alias("value"))
    return per.select("instance", "value", V.classify(F.col("value"), [10, 50]).alias("band"))


def run_share_of_total(spark: SparkSession, base: str) -> DataFrame:
    r = _cpu_rates(spark, base, "irate", 120.0)
    out = V.share_of_total(r, ["instance", "cpu"])
    return out.select("instance", label("cpu").alias("cpu"), label("type").alias("type"), "t", "share")


def run_name_series(spark: SparkSession, base: str) -> DataFrame:
    s = ts.select_series(samples(spark, base), "db_client_request_latency_bucket")
    d = s.select("metric", "cluster", "dc", "rack", "instance", "lkey").distinct()
    named = d.withColumn("name", V.name_series("{{cluster}} {{request_type}} p{{le}}"))
    return _text(named).select("instance", "labels_text", "name")


def run_drop_idle_series(spark: SparkSession, base: str) -> DataFrame:
    r = ts.counter_irate(series(spark, base, "db_dropped_message_dropped_total"), GRID, 120.0)
    return _text(V.drop_idle_series(r)).select("instance", "labels_text", "points")


def run_rank_series(spark: SparkSession, base: str) -> DataFrame:
    c = ts.current_values(series(spark, base, "db_table_live_disk_space_used_total"))
    ranked = V.rank_series(c, ["cluster"], k=5)
    return _text(ranked).select("cluster", "instance", "labels_text", "value", F.col("rank").cast("int"))


def retain_by_age(df: DataFrame, now, days: float = 365.0, ts_col: str = "ts") -> DataFrame:
    """Rows younger than ``days`` before ``now``, i.e. ``ts > now - days``."""
    cut = ts._micros(now) - int(days * 86400 * ts.MICROS)
    return df.filter(F.col(ts_col) > F.timestamp_micros(F.lit(cut)))


def run_retain_by_age(spark: SparkSession, base: str) -> DataFrame:
    s = samples(spark, base)
    now = datetime(2026, 2, 2, 12, 0, tzinfo=timezone.utc)
    cut = F.timestamp_micros(F.lit(ts._micros(now) - int(365 * 86400 * ts.MICROS)))
    kept = F.col("ts") > cut
    return s.groupBy("metric").agg(
        F.count(F.when(kept, 1)).alias("kept"), F.count(F.when(~kept, 1)).alias("dropped")
    )
