"""Reports for finding the cause of a fault: nodes that were away, nodes slower
than their peers and metrics that moved along with a cluster's latency."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions import ieee
from fleetscope.functions.series import SERIES, TOPOLOGY, label, labels_text
from fleetscope.operators import histograms as H
from fleetscope.operators import timeseries as ts
from fleetscope.plans.common import DASHBOARD_GRID as GRID
from fleetscope.plans.common import LOOKBACK_S, named_by, samples
from fleetscope.plans.latency import KEYSPACE_OPERATIONS, request_latency_percentiles

UPTIME = "collectd_uptime"
LEVELS_NAMED_TOTAL = ("db_storage_total_hints_in_progress_total", "db_table_pending_flushes_total")
COUNTERS_WITHOUT_SUFFIX = ("db_compaction_completed_tasks",)


def silences(seen: DataFrame, gap_s: int = 300) -> DataFrame:
    """Spans of more than ``gap_s`` in which a node has no sample.

    ``from_ts`` is the node's last sample before, ``to_ts`` its first one after;
    ``to_ts`` is null while the node is still silent at the latest time of all
    samples.  Samples are first reduced to the ends of every slice of ``gap_s``.
    No silence fits inside a slice, so only slice ends are shuffled and sorted.
    """
    slices = seen.groupBy(*TOPOLOGY, F.floor(F.unix_micros("ts") / F.lit(gap_s * ts.MICROS)).alias("slice")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"))
    latest = seen.agg(F.max("ts")).scalar()
    after = F.lead("first").over(Window.partitionBy(*TOPOLOGY).orderBy("slice"))
    ends = slices.select(*TOPOLOGY, F.col("last").alias("from_ts"), after.alias("to_ts"))
    length = F.unix_micros(F.coalesce("to_ts", latest)) - F.unix_micros("from_ts")
    return ends.filter(length > gap_s * ts.MICROS)


def restarts(uptime: DataFrame) -> DataFrame:
    """Pairs of neighbouring uptime samples of a node whose value falls.

    NaN is left out, and the smallest of several values at one time counts.
    """
    read = uptime.filter((F.col("metric") == UPTIME) & ~F.isnan("value")).groupBy(*TOPOLOGY, "ts").agg(
        F.min("value").alias("value"))
    before = Window.partitionBy(*TOPOLOGY).orderBy("ts")
    pairs = read.select(*TOPOLOGY, F.lag("ts").over(before).alias("from_ts"), F.col("ts").alias("to_ts"), "value",
                        F.lag("value").over(before).alias("previous"))
    return pairs.filter(F.col("value") < F.col("previous")).drop("value", "previous")


def node_incidents(uptime: DataFrame, others, gap_s: int = 300) -> DataFrame:
    """Restarts and silences of every node; ``others`` are further sample tables that show a node alive."""
    seen = reduce(DataFrame.unionByName, [t.select(*TOPOLOGY, "ts") for t in (uptime, *others)])
    found = silences(seen, gap_s).withColumn("kind", F.lit("silence")).unionByName(
        restarts(uptime).withColumn("kind", F.lit("restart")))
    return found.select(*TOPOLOGY, "kind", "from_ts", "to_ts")


def run_node_incidents(spark: SparkSession, base: str) -> DataFrame:
    return node_incidents(samples(spark, base, "uptime_samples"),
                          [samples(spark, base), samples(spark, base, "further_samples")])


def _sum_of_others(value: str, group, member) -> Column:
    """Sum of ``value`` over the other rows of a group; null where no other row has one.

    Adding the rows before and after, rather than taking the own value off the
    total, keeps zero totals exact and a member's NaN out of its own comparison.
    """
    near = Window.partitionBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    before = F.sum(value).over(near.orderBy(*member))
    after = F.sum(value).over(near.orderBy(*[F.desc(c) for c in member]))
    return F.when(before.isNull(), after).when(after.isNull(), before).otherwise(before + after)


def slow_nodes(samples_df: DataFrame, operations: dict = KEYSPACE_OPERATIONS, grid: ts.Grid = GRID,
               range_s: float = 300.0, quantile: float = 0.99) -> DataFrame:
    """Latency quantile of every node over the whole grid beside that of the rest of its cluster."""
    node = [*TOPOLOGY, "op"]
    rates = ts.counter_rate(ts.dedupe_samples(ts.select_series(samples_df, list(operations))), grid, range_s, name="r")
    sums = rates.groupBy(*TOPOLOGY, named_by("metric", operations).alias("op"), label("le").alias("le")).agg(
        F.sum("r").alias("r"))
    # A node's row for every bound of its cluster, so that the others' buckets are whole where it lacks one.
    own = sums.groupBy(*node).agg(F.map_from_entries(F.collect_list(F.struct("le", "r"))).alias("own"))
    bounds = F.collect_set(F.array_sort(F.map_keys("own"))).over(Window.partitionBy("cluster", "op"))
    own = own.withColumn("bounds", F.array_distinct(F.flatten(bounds)))
    rows = own.select(*node, "own", F.explode("bounds").alias("le")).select(
        *node, "le", F.try_element_at("own", F.col("le")).alias("node"))
    rows = rows.withColumn("others", _sum_of_others("node", ["cluster", "op", "le"], ["dc", "rack", "instance"]))
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("rate")) for side in ("node", "others")])
    buckets = rows.select(*node, "le", F.inline(sides)).filter(F.col("rate").isNotNull())
    found = H.histogram_quantile(buckets, [quantile], [*node, "side"], value="rate", name="us")
    of = lambda side: F.max(F.when(F.col("side") == side, F.col("us"))).alias(f"{side}_us")
    return found.groupBy(*node).agg(of("node"), of("others")).withColumn("ratio", ieee.div(F.col("node_us"), F.col("others_us")))


def run_slow_nodes(spark: SparkSession, base: str) -> DataFrame:
    return slow_nodes(samples(spark, base, "further_samples"))


def _varies(value: str) -> Column:
    """Whether a value differs between rows by more than rounding."""
    low, high = F.min(value), F.max(value)
    return high - low > 1e-12 * F.greatest(F.abs(low), F.abs(high))


def latency_correlates(request_samples: DataFrame, all_samples: DataFrame, grid: ts.Grid = GRID,
                       range_s: float = 300.0, quantile: float = 0.99, least_steps: int = 10) -> DataFrame:
    """Pearson correlation of every series with the read latency of its cluster.

    Counters are compared by their rate, other metrics by their level.  Only
    steps at which both values are finite count; series with fewer than
    ``least_steps`` of them, or without any movement on either side, have no row.
    """
    latency = request_latency_percentiles(request_samples, grid, [quantile], ["read"], range_s).select(
        F.col("cluster").alias("of_cluster"), F.col("t").alias("at"), "latency_us")
    metric = F.col("metric")
    counter = (metric.endswith("_total") | metric.endswith("_bucket") | metric.isin(*COUNTERS_WITHOUT_SUFFIX)) & ~metric.isin(
        *LEVELS_NAMED_TOTAL)
    moves = ts.counter_rate(ts.dedupe_samples(all_samples.filter(counter)), grid, range_s).unionByName(
        ts.align_to_grid(ts.dedupe_samples(all_samples.filter(~counter)), grid, LOOKBACK_S))
    finite = lambda c: ~F.isnan(c) & (F.abs(c) < float("inf"))
    both = moves.filter(finite("value")).join(
        latency.filter(finite("latency_us")), (F.col("cluster") == F.col("of_cluster")) & (F.col("t") == F.col("at")))
    correlation = ieee.div(F.covar_pop("value", "latency_us"), F.stddev_pop("value") * F.stddev_pop("latency_us"))
    found = both.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("steps"), correlation.alias("correlation"),
        (_varies("value") & _varies("latency_us")).alias("moved"))
    return found.filter((F.col("steps") >= least_steps) & F.col("moved")).select(
        "cluster", "dc", "rack", "instance", "metric", labels_text("lkey").alias("labels_text"), "steps", "correlation")


def run_latency_correlates(spark: SparkSession, base: str) -> DataFrame:
    requests = samples(spark, base)
    return latency_correlates(requests, requests.unionByName(samples(spark, base, "further_samples")))
