"""Latency reports: request percentiles merged correctly across nodes.

Each node exports cumulative bucket counters.  The per-second rate of every
bucket series is taken first, so a restart on one node never corrupts the
others; rates are then summed across nodes per bucket bound, and quantiles
are interpolated from the merged buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.series import label
from fleetscope.operators import histograms as H
from fleetscope.operators import timeseries as ts
from fleetscope.operators import routing as R
from fleetscope.operators import shaping as S
from fleetscope.plans.common import DASHBOARD_GRID, named_by, series
from fleetscope.sources.tables import read_table

LATENCY_BUCKETS = "db_client_request_latency_bucket"


def merged_bucket_rates(buckets: DataFrame, grid: ts.Grid, by, range_s: float = 300.0,
                        rate: str = "rate", irate: bool = False) -> DataFrame:
    """Bucket rates per series, summed by ``by`` labels, time and ``le``."""
    if irate:
        r = ts.counter_irate(buckets, grid, range_s, name="r")
    else:
        r = ts.counter_rate(buckets, grid, range_s, name="r")
    cols = [label(b).alias(b) for b in by]
    r = r.select(*cols, label("le").alias("le"), "t", "r")
    return r.groupBy(*by, "t", "le").agg(F.sum("r").alias(rate))


def request_latency_percentiles(samples: DataFrame, grid: ts.Grid, qs=(0.98, 0.99, 0.999),
                                request_types=("read", "write"), range_s: float = 300.0) -> DataFrame:
    """p98, p99 and p999 latency (µs) of reads and writes per cluster."""
    sel = ts.select_series(samples, LATENCY_BUCKETS, [("request_type", "=~", "|".join(request_types))])
    merged = merged_bucket_rates(ts.dedupe_samples(sel), grid, ["cluster", "request_type"], range_s)
    return H.histogram_quantile(merged, qs, ["cluster", "request_type", "t"], value="rate", name="latency_us")


def run_request_latency_percentiles(spark: SparkSession, base: str) -> DataFrame:
    from fleetscope.plans.common import samples as load

    out = request_latency_percentiles(load(spark, base), DASHBOARD_GRID)
    return out.select("cluster", "request_type", "t", "q", "latency_us")


def run_merge_histograms(spark: SparkSession, base: str) -> DataFrame:
    merged = merged_bucket_rates(series(spark, base, LATENCY_BUCKETS), DASHBOARD_GRID, ["cluster", "request_type"])
    return merged.select("cluster", "request_type", "le", "t", "rate")


def run_histogram_quantile(spark: SparkSession, base: str) -> DataFrame:
    merged = merged_bucket_rates(series(spark, base, LATENCY_BUCKETS), DASHBOARD_GRID, ["cluster", "request_type"])
    out = H.histogram_quantile(merged, H.QUANTILES, ["cluster", "request_type", "t"], value="rate")
    return out.select("cluster", "request_type", "t", "q", "value")


def coordinator_latency(samples: DataFrame, grid: ts.Grid, by: str = "cluster", range_s: float = 300.0,
                        quantile: float = 0.95) -> DataFrame:
    """The chosen quantile by topology level and request type."""
    sel = ts.dedupe_samples(ts.select_series(samples, LATENCY_BUCKETS))
    merged = merged_bucket_rates(sel, grid, [by, "request_type"], range_s)
    out = H.histogram_quantile(merged, [quantile], [by, "request_type", "t"], value="rate", name="latency_us")
    return out.select(F.col(by).alias("level_value"), "request_type", "t", "latency_us")


def run_coordinator_latency(spark: SparkSession, base: str) -> DataFrame:
    from fleetscope.plans.common import samples as load

    return coordinator_latency(load(spark, base), DASHBOARD_GRID)


def other_latency(samples: DataFrame, grid: ts.Grid, range_s: float = 60.0, resolution_s: float = 30.0) -> DataFrame:
    """p99 of request types other than read, write and hyphenated ones, via a subquery rate."""
    sel = ts.select_series(samples, LATENCY_BUCKETS, [("request_type", "!~", "read|write|.*-.*")])
    r = ts.subquery(ts.dedupe_samples(sel), grid, "rate", range_s, resolution_s, name="r")
    r = r.select("cluster", label("request_type").alias("request_type"), label("le").alias("le"), "t", "r")
    merged = r.groupBy("cluster", "request_type", "t", "le").agg(F.sum("r").alias("rate"))
    out = H.histogram_quantile(merged, [0.99], ["cluster", "request_type", "t"], value="rate", name="p99_us")
    return out.select("cluster", "request_type", "t", "p99_us")


def run_other_latency(spark: SparkSession, base: str) -> DataFrame:
    from fleetscope.plans.common import samples as load

    return other_latency(load(spark, base), DASHBOARD_GRID)


def latency_by_operation(samples: DataFrame, operations: dict, grid: ts.Grid, by, quantile: float = 0.95,
                         range_s: float = 300.0, irate: bool = False, matchers=()) -> DataFrame:
    """The chosen quantile per ``by`` labels and operation; ``operations`` maps a bucket metric to its name.

    All operations come from one scan and one shuffle of their series.
    """
    by = list(by)
    sel = ts.dedupe_samples(ts.select_series(samples, list(operations), matchers))
    merged = merged_bucket_rates(sel, grid, ["metric", *by], range_s, irate=irate)
    q = H.histogram_quantile(merged, [quantile], ["metric", *by, "t"], value="rate", name="latency_us")
    return q.select(*by, named_by("metric", operations).alias("op"), "t", "latency_us")


def _of_table(keyspace: str | None, table: str | None) -> list:
    return [(name, "=", value) for name, value in (("keyspace", keyspace), ("table", table)) if value is not None]


TABLE_OPERATIONS = {"db_table_read_latency_bucket": "read", "db_table_write_latency_bucket": "write"}


def table_latency(samples: DataFrame, grid: ts.Grid, keyspace: str | None = None, table: str | None = None,
                  quantile: float = 0.95, range_s: float = 300.0, operations: dict = TABLE_OPERATIONS) -> DataFrame:
    """Chosen latency quantile per table and operation (local reads and writes), from irate of buckets."""
    return latency_by_operation(samples, operations, grid, ["cluster", "keyspace", "table"], quantile, range_s,
                                irate=True, matchers=_of_table(keyspace, table))


def run_table_latency(spark: SparkSession, base: str) -> DataFrame:
    from fleetscope.plans.common import samples as load

    return table_latency(load(spark, base), DASHBOARD_GRID)


COORDINATOR_OPERATIONS = {
    "db_table_range_latency_bucket": "range",
    "db_table_coordinator_read_latency_bucket": "coordinator_read",
    "db_table_coordinator_scan_latency_bucket": "coordinator_scan",
}


def run_table_coordinator_latency(spark: SparkSession, base: str) -> DataFrame:
    from fleetscope.plans.common import samples as load

    return table_latency(load(spark, base, "further_samples"), DASHBOARD_GRID, operations=COORDINATOR_OPERATIONS)


KEYSPACE_OPERATIONS = {"db_keyspace_read_latency_bucket": "read", "db_keyspace_write_latency_bucket": "write"}


def keyspace_latency(samples: DataFrame, grid: ts.Grid, keyspace: str | None = None, quantile: float = 0.95,
                     range_s: float = 300.0) -> DataFrame:
    """Chosen quantile of read and write latency per keyspace."""
    return latency_by_operation(samples, KEYSPACE_OPERATIONS, grid, ["cluster", "keyspace"], quantile, range_s,
                                matchers=_of_table(keyspace, None))


def run_keyspace_latency(spark: SparkSession, base: str) -> DataFrame:
    from fleetscope.plans.common import samples as load

    return keyspace_latency(load(spark, base, "further_samples"), DASHBOARD_GRID)


def snapshot_buckets(snapshots: DataFrame, nodes: DataFrame, timers: dict) -> DataFrame:
    """Timer snapshots as samples of cumulative latency buckets.

    ``timers`` maps a clean timer name to its request type.  Names are cleaned
    once per distinct name, and only the wanted timers are rebucketed.
    """
    rows = R.with_clean_names(snapshots.filter(F.col("kind") == "timer").select(
        "host", "ts", "name", "offsets", "counts")).filter(F.col("clean_name").isin(*timers))
    rows = rows.filter(H.rebucketable(F.col("offsets"), F.col("counts"))).withColumn(
        "_counts", H.rebucket(F.col("offsets"), F.col("counts")))
    bounds = F.array(*[F.lit(b) for b in H.bound_labels()])
    rows = S.add_topology(rows.select("host", "ts", named_by("clean_name", timers).alias("request_type"),
                                      F.inline(F.arrays_zip(bounds.alias("le"), F.col("_counts").alias("count")))), nodes)
    labels = F.create_map(F.lit("request_type"), F.col("request_type"), F.lit("le"), F.col("le"))
    return rows.select(F.lit(LATENCY_BUCKETS).alias("metric"), "cluster", "dc", "rack", F.col("host").alias("instance"),
                       labels.alias("labels"), "ts", F.col("count").cast("double").alias("value"))


def run_snapshot_latency_report(spark: SparkSession, base: str) -> DataFrame:
    """Read and write percentiles from the nodes' own snapshots, without scraped samples."""
    request = "org.example.db.metrics.client_request.latency."
    buckets = snapshot_buckets(read_table(spark, base, "metric_snapshots"), read_table(spark, base, "fleet_nodes"),
                               {request + "read": "read", request + "write": "write"})
    return request_latency_percentiles(buckets, DASHBOARD_GRID).select("cluster", "request_type", "t", "q", "latency_us")
