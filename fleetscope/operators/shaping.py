"""Shaping metric snapshots into value lists and archive records.

Input is a *snapshots* DataFrame (one metric of one host at one tick; see
``metric_snapshots``).  Every function is a narrow projection, so shaping a
fleet's snapshots needs no shuffle beyond removing exactly repeated rows.

A value list is ``host, ts, name, type, values``; a record is ``host, name,
ts, record_type, tags, data`` with ``data`` as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.operators import histograms as H
from fleetscope.operators.routing import normalize_name
from fleetscope.operators.running import hour_bucket, running_total

NANOS_PER_UNIT = {"nanoseconds": 1.0, "microseconds": 1e3, "milliseconds": 1e6, "seconds": 1e9,
                  "minutes": 60e9, "hours": 3600e9}
SECONDS_PER_UNIT = {"seconds": 1.0, "minutes": 60.0, "hours": 3600.0, "days": 86400.0}
HIST_FIELDS = ("count", "max", "mean", "min", "stddev", "p50", "p75", "p90", "p95", "p98", "p99", "p999")


SNAPSHOT_COLUMNS = ("host", "ts", "tick", "name", "kind", "value", "count", "stats", "rates", "offsets", "counts",
                    "removed", "shutting_down")


def dedupe_snapshots(df: DataFrame) -> DataFrame:
    """Exactly repeated snapshot rows kept once.

    Rows are compared on the snapshot columns only; columns derived from them
    (such as ``clean_name`` and ``route``) do not change the result.  Input that
    was deduplicated before keeps its partitioning on those columns, so a
    second call needs no shuffle.
    """
    cols = [c for c in SNAPSHOT_COLUMNS if c in df.columns]
    return df.dropDuplicates(cols)


def _d(c) -> Column:
    return c.cast("double")


def clean_name_of(df: DataFrame) -> Column:
    """The canonical name: a precomputed ``clean_name`` column when present."""
    return F.col("clean_name") if "clean_name" in df.columns else normalize_name(F.col("name"))


def _marks(df: DataFrame) -> list[str]:
    """Column that value lists take over from their snapshot row, where it has one."""
    return [c for c in ("archived",) if c in df.columns]


def _value_list(df: DataFrame, type_: str, values: Column) -> DataFrame:
    return df.select("host", "ts", clean_name_of(df).alias("name"), F.lit(type_).alias("type"),
                     values.alias("values"), *_marks(df))


def shape_counters(snapshots: DataFrame) -> DataFrame:
    """Counter snapshots as ``counter`` value lists holding the running count."""
    c = dedupe_snapshots(snapshots.filter(F.col("kind") == "counter")).filter(F.col("count").isNotNull())
    return _value_list(c, "counter", F.array(_d(F.col("count"))))


def histogram_values(count: Column, stats: Column, scale: float = 1.0) -> Column:
    """``[count, max, mean, min, stddev, p50, ..., p999]`` with durations divided by ``scale``."""
    def s(f):
        return _d(stats[f]) / F.lit(scale) if scale != 1.0 else _d(stats[f])

    return F.array(_d(count), s("max"), s("mean"), s("min"), s("stddev"), s("p50"), s("p75"), s("p90"),
                   s("p95"), s("p98"), s("p99"), s("p999"))


def shape_gauges(snapshots: DataFrame) -> DataFrame:
    """Numeric gauges become ``gauge`` lists; bucket-array gauges become
    ``histogram`` lists of their bucket statistics (rejected arrays are left out)."""
    g = dedupe_snapshots(snapshots.filter(F.col("kind") == "gauge"))
    numeric = _value_list(g.filter(F.col("value").isNotNull()), "gauge", F.array(_d(F.col("value"))))
    arrays = g.filter(F.col("value").isNull() & (F.size(F.coalesce("counts", F.array())) > 0))
    arrays = H.bucket_stats(arrays, "counts", "_bs").filter(F.col("_bs").isNotNull())
    hist = _value_list(arrays, "histogram", F.array(*[_d(F.col("_bs")[f]) for f in HIST_FIELDS]))
    return numeric.unionByName(hist)


def meter_values(count: Column, rates: Column, rate_factor: float = 1.0) -> Column:
    def r(f):
        return _d(rates[f]) * F.lit(rate_factor)

    return F.array(_d(count), r("mean"), r("m1"), r("m5"), r("m15"))


def shape_meters(snapshots: DataFrame, rate_unit: str = "seconds") -> DataFrame:
    """``meter`` lists ``[count, mean, m1, m5, m15]``, rates per ``rate_unit``."""
    m = dedupe_snapshots(snapshots.filter(F.col("kind") == "meter"))
    return _value_list(m, "meter", meter_values(F.col("count"), F.col("rates"), SECONDS_PER_UNIT[rate_unit]))


def shape_histograms(snapshots: DataFrame) -> DataFrame:
    """``histogram`` lists from count and stats; no unit conversion."""
    h = dedupe_snapshots(snapshots.filter(F.col("kind") == "histogram"))
    return _value_list(h, "histogram", histogram_values(F.col("count"), F.col("stats")))


def shape_timers(snapshots: DataFrame, rate_unit: str = "seconds", duration_unit: str = "microseconds") -> DataFrame:
    """Up to three lists per timer row: ``histogram`` (durations in
    ``duration_unit``), ``meter``, and ``micros`` = ``[count, sum, 25 buckets, inf]``.

    ``sum`` is the mean in µs times the count; the buckets are cumulative
    counts at the latency bounds.  Rows whose offsets and counts differ in
    length have no ``micros`` list.
    """
    t = dedupe_snapshots(snapshots.filter(F.col("kind") == "timer"))
    scale = NANOS_PER_UNIT[duration_unit]
    buckets = H.rebucket(F.col("offsets"), F.col("counts"))
    total = _d(F.col("stats")["mean"]) / F.lit(1000.0) * _d(F.col("count"))
    micros_vals = F.concat(F.array(_d(F.col("count")), total), F.transform(buckets, lambda b: b.cast("double")))

    def entry(type_: str, values: Column) -> Column:
        return F.struct(F.lit(type_).alias("type"), values.alias("values"))

    # all lists of a row come from one projection: one pass, one shuffle
    lists = F.array(
        entry("histogram", histogram_values(F.col("count"), F.col("stats"), scale)),
        entry("meter", meter_values(F.col("count"), F.col("rates"), SECONDS_PER_UNIT[rate_unit])),
        F.when(H.rebucketable(F.col("offsets"), F.col("counts")), entry("micros", micros_vals)),
    )
    out = t.select("host", "ts", clean_name_of(t).alias("name"), *_marks(t),
                   F.explode(F.filter(lists, lambda e: e.isNotNull())).alias("_l"))
    return out.select("host", "ts", "name", F.col("_l.type").alias("type"), F.col("_l.values").alias("values"), *_marks(t))


def convert_units(timers: DataFrame, rate_unit: str = "seconds", duration_unit: str = "microseconds") -> DataFrame:
    """Timer stats multiplied by 1 / nanoseconds per unit and rates by seconds per unit."""
    k = 1.0 / NANOS_PER_UNIT[duration_unit]
    r = SECONDS_PER_UNIT[rate_unit]
    stats = F.struct(*[(_d(F.col("stats")[f]) * F.lit(k)).alias(f)
                       for f in ("min", "max", "mean", "stddev", "p50", "p75", "p90", "p95", "p98", "p99", "p999")])
    rates = F.struct(*[(F.col("rates")[f] * F.lit(r)).alias(f) for f in ("mean", "m1", "m5", "m15")])
    return timers.withColumn("stats", stats).withColumn("rates", rates)


# ---- records ---------------------------------------------------------------

def _sampling_stats(stats: Column, scale: float, truncate_extremes: bool) -> Column:
    def s(f):
        return _d(stats[f]) / F.lit(scale)

    lo, hi = s("min"), s("max")
    if truncate_extremes:
        lo, hi = F.floor(lo).cast("long"), F.floor(hi).cast("long")
    return F.struct(lo.alias("min"), hi.alias("max"), s("mean").alias("mean"), s("p50").alias("median"),
                    s("p75").alias("p75"), s("p95").alias("p95"), s("p98").alias("p98"), s("p99").alias("p99"),
                    s("p999").alias("p999"), s("stddev").alias("std_dev"))


def _rate_stats(rates: Column, factor: float) -> Column:
    return F.struct(*[(_d(rates[src]) * F.lit(factor)).alias(dst) for src, dst in
                      (("m1", "m1Rate"), ("m5", "m5Rate"), ("m15", "m15Rate"), ("mean", "meanRate"))])


def _record(df: DataFrame, record_type: str, data: Column, tags: Column | None = None) -> DataFrame:
    tag_map = tags if tags is not None else F.create_map(F.lit("host"), F.col("host"))
    return df.select("host", clean_name_of(df).alias("name"), "ts", F.lit(record_type).alias("record_type"),
                     tag_map.alias("tags"), F.to_json(data).alias("data"))


def meter_records(snapshots: DataFrame, rate_unit: str = "seconds") -> DataFrame:
    m = dedupe_snapshots(snapshots.filter(F.col("kind") == "meter"))
    unit = f"events/{rate_unit[:-1]}"
    data = F.struct(F.col("count").alias("count"), _rate_stats(F.col("rates"), SECONDS_PER_UNIT[rate_unit])
                    .alias("rateStats"), F.lit(unit).alias("rateUnit"))
    return _record(m, "METER", data)


def histogram_records(snapshots: DataFrame) -> DataFrame:
    h = dedupe_snapshots(snapshots.filter(F.col("kind") == "histogram"))
    data = F.struct(F.col("count").alias("count"), _sampling_stats(F.col("stats"), 1.0, False).alias("samplingStats"))
    return _record(h, "HISTOGRAM", data)


def timer_records(snapshots: DataFrame, rate_unit: str = "seconds", duration_unit: str = "microseconds") -> DataFrame:
    """TIMER records: stats in ``duration_unit`` with min and max truncated to
    whole units, rates, and the cumulative latency buckets as tags."""
    t = dedupe_snapshots(snapshots.filter(F.col("kind") == "timer"))
    unit = f"events/{rate_unit[:-1]}"
    data = F.struct(
        F.col("count").alias("count"),
        _sampling_stats(F.col("stats"), NANOS_PER_UNIT[duration_unit], True).alias("samplingStats"),
        _rate_stats(F.col("rates"), SECONDS_PER_UNIT[rate_unit]).alias("rateStats"),
        F.lit(unit).alias("rateUnit"),
        F.lit(duration_unit).alias("durationUnit"),
    )
    buckets = H.rebucket(F.col("offsets"), F.col("counts"))
    keys = F.array(*[F.lit("bucket_" + str(b)) for b in H.LATENCY_BOUNDS_US] + [F.lit("bucket_inf")])
    t = t.withColumn("_buckets", buckets)
    bucket_tags = F.map_from_arrays(keys, F.transform(F.col("_buckets"), lambda b: b.cast("string")))
    base = F.create_map(F.lit("host"), F.col("host"))
    tags = F.when(F.col("_buckets").isNull(), base).otherwise(F.map_concat(base, bucket_tags))
    return _record(t, "TIMER", data, tags)


def topology_tags(host: Column, cluster: Column, dc: Column, rack: Column) -> Column:
    return F.create_map(F.lit("host"), host, F.lit("cluster"), cluster, F.lit("datacenter"), dc, F.lit("rack"), rack)


def add_topology(df: DataFrame, nodes: DataFrame, host: str = "host") -> DataFrame:
    """Add ``cluster, dc, rack`` by exact host; unknown hosts or missing fields
    give '', ``unknown_dc`` and ``unknown_rack``.

    The node inventory is a dimension; Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    n = nodes.select(F.col("host").alias("_h"), F.col("cluster").alias("_c"), F.col("dc").alias("_d"),
                     F.col("rack").alias("_r")).dropDuplicates(["_h"])
    out = df.join(n, df[host] == n["_h"], "left")
    return out.withColumn("cluster", F.coalesce("_c", F.lit(""))).withColumn(
        "dc", F.coalesce("_d", F.lit("unknown_dc"))).withColumn(
        "rack", F.coalesce("_r", F.lit("unknown_rack"))).drop("_h", "_c", "_d", "_r")


def thinning_factor(sample_s: float, upload_s: float) -> int:
    """k = max(1, floor(min(upload_s, 300) / sample_s))."""
    return max(1, int(min(upload_s, 300) // sample_s))


def thin(snapshots: DataFrame, k: int) -> DataFrame:
    """Rows on every k-th tick of their host (ticks counted from 0)."""
    return snapshots.filter(F.col("tick") % F.lit(k) == 0)


def thin_by_time(snapshots: DataFrame, k: int) -> DataFrame:
    """Rows on every k-th snapshot time of their host, beginning with its first.

    For senders that do not number their ticks.  A restart does not begin the
    count anew, and rows without a time share one tick after all others.  Times
    are numbered per host and hour and then offset, so a host may hold any
    share of the rows.
    """
    times = snapshots.select("host", "ts").distinct()
    numbered = running_total(times, ["host"], hour_bucket(F.col("ts")), [F.col("ts")], F.lit(1), "number")
    kept = numbered.filter((F.col("number") - 1) % F.lit(k) == 0).select(F.col("host").alias("_h"), F.col("ts").alias("_t"))
    return snapshots.join(kept, F.col("host").eqNullSafe(F.col("_h")) & F.col("ts").eqNullSafe(F.col("_t")), "left_semi")


def archive_type(kind: Column, value: Column, counts: Column) -> Column:
    """Record type a row is archived as; null when it is not archived."""
    return (
        F.when(kind.isin("meter", "histogram", "timer"), F.upper(kind))
        .when((kind == "gauge") & value.isNotNull(), F.lit("GAUGE"))
        .when((kind == "gauge") & (F.size(F.coalesce(counts, F.array())) > 0), F.lit("HISTOGRAM"))
        .when(kind == "counter", F.lit("COUNTER"))
    )
