"""The agent's jobs over metric snapshots: clean names, route by filter rules,
attach topology, flatten every metric kind into value lists and archive records.

Routes are computed once per distinct raw name and joined back to the rows;
Spark broadcasts the route table when its measured size allows and shuffles
otherwise.  Everything else is a narrow projection of the snapshot rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.operators import histograms as H
from fleetscope.operators import observations as O
from fleetscope.operators import routing as R
from fleetscope.operators import shaping as S
from fleetscope.operators.running import running_total
from fleetscope.session import run_folder
from fleetscope.sources.tables import read_table

RULE_VERSION = 1
FIXED_NOW = datetime(2026, 2, 2, 12, 0, tzinfo=timezone.utc)


def snapshots(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "metric_snapshots")


def named_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Snapshots with ``clean_name``, cleaned once per distinct raw name."""
    return R.with_clean_names(snapshots(spark, base))


def rules(spark: SparkSession, base: str, version: int = RULE_VERSION, strict: bool = True):
    return R.load_rules(read_table(spark, base, "filter_rule_versions"), version, strict)[0]


def routed(spark: SparkSession, base: str, version: int = RULE_VERSION) -> DataFrame:
    """Snapshot rows with ``clean_name`` and ``route``."""
    snaps = snapshots(spark, base)
    rt = R.routes(snaps, rules(spark, base, version))
    return snaps.join(rt, "name", "inner")


def run_normalize_names(spark: SparkSession, base: str) -> DataFrame:
    names = snapshots(spark, base).select("name").distinct()
    return names.select("name", R.normalize_name(F.col("name")).alias("clean_name"))


def run_match_filter_rules(spark: SparkSession, base: str) -> DataFrame:
    rs = rules(spark, base)
    names = snapshots(spark, base).select("name").distinct()
    m = R.match_rules(F.col("name"), rs)
    return names.select("name", m["rule"].cast("int").alias("rule"), m["policy"].alias("policy"),
                        m["scope"].alias("scope"))


def run_route_metrics(spark: SparkSession, base: str) -> DataFrame:
    return R.routes(snapshots(spark, base), rules(spark, base)).select("name", "clean_name", "route")


def run_route_counts(spark: SparkSession, base: str) -> DataFrame:
    pairs = snapshots(spark, base).select("host", "name").distinct()
    rt = R.routes(pairs, rules(spark, base))
    return pairs.join(rt, "name").groupBy("host", "route").agg(F.count_distinct("name").alias("metrics"))


def run_bucket_stats(spark: SparkSession, base: str) -> DataFrame:
    rows = snapshots(spark, base).filter(F.col("counts").isNotNull() & F.col("offsets").isNull())
    st = H.bucket_stats(rows, "counts", "s").filter(F.col("s").isNotNull())
    return st.select("host", "ts", "name", *[F.col("s")[f].alias(f) for f in
                                            ("count", "min", "max", "mean", "p50", "p75", "p90", "p95", "p98",
                                             "p99", "p999")])


def run_rebucket_latency(spark: SparkSession, base: str) -> DataFrame:
    t = S.dedupe_snapshots(snapshots(spark, base).filter(F.col("kind") == "timer").select(
        "host", "ts", "name", "offsets", "counts"))
    b = t.filter(H.rebucketable(F.col("offsets"), F.col("counts"))).withColumn(
        "_b", H.rebucket(F.col("offsets"), F.col("counts")))
    labels = F.array(*[F.lit(x) for x in H.bound_labels()])
    z = F.arrays_zip(labels.alias("le"), F.col("_b").alias("count"))
    return b.select("host", "ts", "name", F.inline(z)).select("host", "ts", "name", "le", "count")


def _lists(df: DataFrame) -> DataFrame:
    return df.select("host", "ts", "name", "type", "values")


def run_shape_counters(spark: SparkSession, base: str) -> DataFrame:
    return _lists(S.shape_counters(named_snapshots(spark, base)))


def run_shape_gauges(spark: SparkSession, base: str) -> DataFrame:
    return _lists(S.shape_gauges(named_snapshots(spark, base)))


def _with_records(spark, job: str, lists: DataFrame, records: DataFrame) -> DataFrame:
    """Write the records beside the value lists and return the value lists."""
    out = run_folder(spark, job)
    records.write.mode("overwrite").parquet(f"{out}/records")
    lists.write.mode("overwrite").parquet(f"{out}/value_lists")
    return _lists(spark.read.parquet(f"{out}/value_lists"))


def run_shape_meters(spark: SparkSession, base: str) -> DataFrame:
    snaps = named_snapshots(spark, base)
    return _with_records(spark, "shape_meters", S.shape_meters(snaps), S.meter_records(snaps))


def run_shape_histograms(spark: SparkSession, base: str) -> DataFrame:
    snaps = named_snapshots(spark, base)
    return _with_records(spark, "shape_histograms", S.shape_histograms(snaps), S.histogram_records(snaps))


def run_shape_timers(spark: SparkSession, base: str) -> DataFrame:
    snaps = named_snapshots(spark, base)
    return _with_records(spark, "shape_timers", S.shape_timers(snaps), S.timer_records(snaps))


def run_convert_units(spark: SparkSession, base: str) -> DataFrame:
    t = S.convert_units(snapshots(spark, base).filter(F.col("kind") == "timer"))
    return t.select("host", "ts", "name", F.col("stats.p99").alias("p99"), F.col("rates.m1").alias("m1"))


def build_records(snaps: DataFrame, nodes: DataFrame, now: datetime) -> DataFrame:
    """Archive records for counters, meters, histograms, timers and numeric
    gauges, plus a ``dbagent.client_started`` EVENT per host at its first ts.

    Null or non-positive times become ``now``; tags carry host, cluster,
    datacenter and rack.
    """
    d = S.dedupe_snapshots(snaps)
    metric = d.filter(F.col("kind").isin("counter", "meter", "histogram", "timer")
                      | ((F.col("kind") == "gauge") & F.col("value").isNotNull()))
    metric = metric.select("host", S.clean_name_of(metric).alias("name"), "ts",
                           F.upper("kind").alias("record_type"))
    started = d.groupBy("host").agg(F.min("ts").alias("ts")).select(
        "host", F.lit("dbagent.client_started").alias("name"), "ts", F.lit("EVENT").alias("record_type"))
    recs = metric.unionByName(started)
    now_ts = F.lit(now).cast("timestamp")
    recs = recs.withColumn("ts", F.when(F.col("ts").isNull() | (F.unix_micros("ts") <= 0), now_ts).otherwise(F.col("ts")))
    recs = S.add_topology(recs, nodes)
    return recs.withColumn("tags", S.topology_tags(F.col("host"), F.col("cluster"), F.col("dc"), F.col("rack")))


def run_build_records(spark: SparkSession, base: str) -> DataFrame:
    recs = build_records(named_snapshots(spark, base), read_table(spark, base, "fleet_nodes"), FIXED_NOW)
    return recs.select("host", "name", "ts", "record_type", F.col("dc").alias("datacenter"), "rack")


def select_archive(routed_rows: DataFrame, sample_s: float = 30, upload_s: float = 300) -> DataFrame:
    """Rows that reach the archive: route ``both``, on a thinning tick, and of a
    kind that archives (rejected bucket arrays do not)."""
    k = S.thinning_factor(sample_s, upload_s)
    d = S.thin(S.dedupe_snapshots(routed_rows.filter(F.col("route") == "both")), k)
    d = d.withColumn("archive_type", S.archive_type(F.col("kind"), F.col("value"), F.col("counts")))
    arrays = (F.col("archive_type") == "HISTOGRAM") & (F.col("kind") == "gauge")
    d = H.bucket_stats(d, "counts", "_bs").filter(~arrays | F.col("_bs").isNotNull()).drop("_bs")
    return d.filter(F.col("archive_type").isNotNull())


def run_select_archive(spark: SparkSession, base: str) -> DataFrame:
    return select_archive(routed(spark, base)).select("host", "ts", "name", "archive_type").distinct()


def run_thin_archive(spark: SparkSession, base: str) -> DataFrame:
    k = S.thinning_factor(30, 300)
    return S.thin(snapshots(spark, base), k).select("host", "tick", "name", "ts").distinct()


def run_thin_by_time(spark: SparkSession, base: str) -> DataFrame:
    k = S.thinning_factor(30, 300)
    return S.thin_by_time(snapshots(spark, base), k).select("host", "name", "ts").distinct()


def final_values(routed_rows: DataFrame) -> DataFrame:
    """The last value of every removed metric outside the thinning schedule.

    Not emitted for dropped metrics or when the removal happens while the
    node shuts down.  ``last_value`` is the latest non-null value (gauges) or
    count (other kinds) at or before the removal, in ts order.
    """
    d = routed_rows.withColumn(
        "_v", F.when(F.col("kind") == "gauge", F.col("value")).otherwise(F.col("count").cast("double")))
    w = Window.partitionBy("host", "name").orderBy(F.col("ts").asc_nulls_first(), F.col("tick"))
    d = d.withColumn("last_value", F.last("_v", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    removed = d.filter(F.col("removed") & (F.col("route") != "drop"))
    latest = removed.groupBy("host", "name").agg(F.max_by(F.struct("ts", "last_value", "shutting_down"), "ts").alias("r"))
    return latest.filter(~F.col("r.shutting_down")).select("host", "name", "r.ts", "r.last_value")


def run_final_values(spark: SparkSession, base: str) -> DataFrame:
    return final_values(routed(spark, base)).select("host", "name", "ts", "last_value")


def run_add_topology(spark: SparkSession, base: str) -> DataFrame:
    per_host = snapshots(spark, base).groupBy("host").agg(F.count(F.lit(1)).alias("rows"))
    out = S.add_topology(per_host, read_table(spark, base, "fleet_nodes"))
    return out.select("host", "cluster", "dc", "rack", "rows")


def custom_metrics(user: DataFrame, kind: str, host, ts, name, count=None, value=None) -> DataFrame:
    """A user table as metric snapshots of ``kind`` with the given Columns."""
    cols = [host.alias("host"), ts.alias("ts"), name.alias("name"), F.lit(kind).alias("kind")]
    cols.append((count if count is not None else F.lit(None)).cast("long").alias("count"))
    cols.append((value if value is not None else F.lit(None)).cast("double").alias("value"))
    return user.select(*cols)


def run_custom_metrics(spark: SparkSession, base: str) -> DataFrame:
    ev = O.dedupe_events(read_table(spark, base, "request_events"))
    ev = ev.withColumn("name", F.concat(F.lit("user.requests."), F.col("outcome")))
    ev = running_total(ev, ["host", "name"], F.floor(F.unix_seconds("ts") / 3600),
                       [F.col("ts"), F.col("event_id")], F.lit(1).cast("long"), "count")
    user = custom_metrics(ev, "counter", F.col("host"), F.col("ts"), F.col("name"), count=F.col("count"))
    snaps = snapshots(spark, base).unionByName(user, allowMissingColumns=True)
    shaped = S.shape_counters(R.with_clean_names(snaps))
    return shaped.select("host", "name", "ts", F.col("values")[0].cast("long").alias("count"))


def run_union_sources(spark: SparkSession, base: str) -> DataFrame:
    ev = read_table(spark, base, "request_events").select("host", "ts", "name", F.lit("counter").alias("kind"))
    allm = snapshots(spark, base).unionByName(ev, allowMissingColumns=True)
    return allm.groupBy("name", "kind").agg(F.count(F.lit(1)).alias("rows"))


def shape_and_route(snaps: DataFrame, nodes: DataFrame, rule_list, sample_s: float = 30,
                    upload_s: float = 300):
    """The agent's main job.

    Returns ``(value_lists, records)``: every live metric's value lists with
    topology and a ``filtered`` mark for rows that do not reach the archive,
    and the archive records of rows that do.
    """
    rt = R.routes(snaps, rule_list)
    rows = S.dedupe_snapshots(snaps).join(rt, "name").filter(F.col("route") != "drop")
    k = S.thinning_factor(sample_s, upload_s)
    archived = (F.col("route") == "both") & (F.col("tick") % F.lit(k) == 0)
    rows = rows.withColumn("archived", archived)
    lists = (S.shape_counters(rows).unionByName(S.shape_gauges(rows)).unionByName(S.shape_meters(rows))
             .unionByName(S.shape_histograms(rows)).unionByName(S.shape_timers(rows)))
    composite = F.col("type").isin("meter", "histogram", "micros")
    lists = lists.withColumn("filtered", composite | ~F.col("archived")).drop("archived")
    lists = S.add_topology(lists, nodes)
    to_archive = rows.filter("archived").drop("archived")
    recs = (S.meter_records(to_archive).unionByName(S.histogram_records(to_archive))
            .unionByName(S.timer_records(to_archive)))
    plain = build_records(to_archive.filter(F.col("kind").isin("counter", "gauge")), nodes, FIXED_NOW)
    plain = plain.filter(F.col("record_type") != "EVENT").select("host", "name", "ts", "record_type", "tags",
                                                                  F.lit(None).cast("string").alias("data"))
    return lists, recs.unionByName(plain)


def run_shape_and_route_snapshots(spark: SparkSession, base: str) -> DataFrame:
    lists, recs = shape_and_route(snapshots(spark, base), read_table(spark, base, "fleet_nodes"),
                                  rules(spark, base))
    out = run_folder(spark, "shape_and_route_snapshots")
    recs.write.mode("overwrite").parquet(f"{out}/records")
    lists.write.mode("overwrite").parquet(f"{out}/value_lists")
    back = spark.read.parquet(f"{out}/value_lists")
    return back.select("host", "cluster", "dc", "rack", "ts", "name", "type", "values", "filtered")
