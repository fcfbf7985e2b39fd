"""Host view: operating system and database panels for every host at once.

The host dashboards show one host at a time; these reports compute all hosts
in one pass and keep ``instance`` in every grouping.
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
from fleetscope.plans.overview import sum_by

IRATE_RANGE_S = 120.0
DISK_WITH_NUMBER = ("disk", "=~", ".*[0-9]")


def run_host_utilization(spark: SparkSession, base: str) -> DataFrame:
    cpu = ts.counter_irate(series(spark, base, "collectd_cpu_total"), GRID, IRATE_RANGE_S)
    cpu = cpu.select("instance", label("type").alias("type"), "t", "value").groupBy("instance", "t").agg(
        F.sum(F.when(F.col("type") == "idle", F.col("value"))).alias("idle"), F.sum("value").alias("all"))
    cpu = cpu.select("instance", "t", (F.lit(100.0) * (F.lit(1.0) - ieee.div(F.col("idle"), F.col("all")))).alias("value"))

    metrics = ["collectd_memory", "collectd_df_df_complex", "collectd_load_shortterm", "collectd_cpu_total"]
    levels = ts.align_to_grid(series(spark, base, metrics), GRID, LOOKBACK_S)
    levels = levels.filter((F.col("metric") != "collectd_df_df_complex") | (label("df") == "root"))

    def total(metric, name=None, kinds=()):
        wanted = F.col("metric") == metric
        return F.sum(F.when(wanted & label(name).isin(*kinds) if kinds else wanted, F.col("value")))

    memory = {kind: total("collectd_memory", "memory", [kind]) for kind in ("free", "cached", "buffered")}
    root = {kind: total("collectd_df_df_complex", "type", [kind]) for kind in ("used", "free", "reserved")}
    cores = F.count_distinct(F.when(F.col("metric") == "collectd_cpu_total", label("cpu")))
    hosts = levels.groupBy("instance", "t").agg(
        (F.lit(100.0) * ieee.div(total("collectd_memory") - memory["free"] - memory["cached"] - memory["buffered"], total("collectd_memory"))).alias("mem_used"),
        (F.lit(100.0) * ieee.div(root["used"], root["used"] + root["free"] + root["reserved"])).alias("root_used"),
        total("collectd_load_shortterm").alias("load"), cores.alias("cores"), F.count_if(F.col("metric") != "collectd_cpu_total").alias("others"))
    hosts = hosts.filter("others > 0").withColumn("load1", F.when(F.col("cores") > 0, ieee.div(F.col("load"), F.col("cores"))))
    found = hosts.join(cpu.withColumnRenamed("value", "cpu_busy"), ["instance", "t"], "full")
    return found.select("instance", "t", "cpu_busy", "mem_used", "root_used", "load1")


CPU_MODES = ("system", "user", "wait", "softirq", "idle")


def run_cpu_modes(spark: SparkSession, base: str) -> DataFrame:
    r = ts.counter_irate(series(spark, base, "collectd_cpu_total"), GRID, IRATE_RANGE_S)
    t = label("type")
    mode = F.when(t.isin(*CPU_MODES), t).otherwise(F.lit("other"))
    g = r.select("instance", mode.alias("mode"), "t", "value").groupBy("instance", "mode", "t").agg(
        F.sum("value").alias("value"))
    out = V.share_of_total(g.withColumn("lkey", F.array().cast("array<struct<key:string,value:string>>")),
                           ["instance"])
    return out.select("instance", "mode", "t", "share")


def run_network_rates(spark: SparkSession, base: str) -> DataFrame:
    metrics = {
        "collectd_interface_if_octets_rx_total": ("rx_bits", 8.0),
        "collectd_interface_if_octets_tx_total": ("tx_bits", 8.0),
        "collectd_interface_if_packets_rx_total": ("rx_packets", 1.0),
        "collectd_interface_if_packets_tx_total": ("tx_packets", 1.0),
    }
    r = ts.counter_irate(series(spark, base, list(metrics)), GRID, IRATE_RANGE_S)
    measure = F.lit(None).cast("string")
    factor = F.lit(None).cast("double")
    for m, (name, k) in metrics.items():
        measure = F.when(F.col("metric") == m, F.lit(name)).otherwise(measure)
        factor = F.when(F.col("metric") == m, F.lit(k)).otherwise(factor)
    return r.select("instance", label("interface").alias("interface"), measure.alias("measure"), "t",
                    (F.col("value") * factor).alias("value"))


def run_disk_rates(spark: SparkSession, base: str) -> DataFrame:
    metrics = {
        "collectd_disk_disk_octets_read_total": "read_bytes",
        "collectd_disk_disk_octets_write_total": "write_bytes",
        "collectd_disk_disk_ops_read_total": "read_ops",
        "collectd_disk_disk_ops_write_total": "write_ops",
    }
    r = ts.counter_irate(series(spark, base, list(metrics), [DISK_WITH_NUMBER]), GRID, IRATE_RANGE_S)
    measure = F.lit(None).cast("string")
    for m, name in metrics.items():
        measure = F.when(F.col("metric") == m, F.lit(name)).otherwise(measure)
    return r.select("instance", label("disk").alias("disk"), measure.alias("measure"), "t", "value")


def run_disk_pressure(spark: SparkSession, base: str) -> DataFrame:
    s = series(spark, base, "collectd_disk_disk_io_time_weighted_io_time_total", [DISK_WITH_NUMBER])
    r = ts.counter_irate(s, GRID, IRATE_RANGE_S)
    return r.select("instance", label("disk").alias("disk"), "t", (F.col("value") / 1000.0).alias("queue"))


def run_host_os_reports(spark: SparkSession, base: str) -> DataFrame:
    """Capacity, memory breakdown, per-core CPU, kernel, TCP, frequency, page
    cache and process panels as one long table of (panel, measure) values."""
    cpu = "collectd_cpu_total"
    named = lambda panel, measure: F.struct(F.lit(panel).alias("panel"), measure.alias("measure"))
    # Panel and measure of every value that is read as a level; all come from one scan.
    levels = {
        cpu: [named("capacity", F.lit("cores"))],
        "collectd_memory": [named("capacity", F.lit("ram_bytes")), named("memory", label("memory"))],
        "collectd_swap": [named("capacity", F.lit("swap_bytes"))],
        "collectd_df_df_complex": [named("capacity", F.lit("root_bytes"))],
        "collectd_uptime": [named("capacity", F.lit("uptime_s"))],
        "collectd_tcpconns_tcp_connections": [named("tcp", label("type"))],
        "collectd_cpufreq": [named("frequency", F.concat(F.lit("cpu"), label("cpufreq")))],
        "collectd_processes_ps_state": [named("processes", label("processes"))],
    }
    rates = {
        "collectd_irq_total": [named("kernel", F.lit("interrupts"))],
        "collectd_vmem_vmpage_faults_total": [named("page_cache", label("type"))],
    }
    latest = {"collectd_contextswitch_total": [named("kernel", F.lit("context_switches"))]}

    def panels(v: DataFrame, names: dict) -> DataFrame:
        entries = F.coalesce(*[F.when(F.col("metric") == metric, F.array(*own)) for metric, own in names.items()])
        core = F.when(F.col("metric") == cpu, label("cpu")).alias("core")
        totals = v.select("instance", "t", "value", core, F.inline(entries)).groupBy("instance", "panel", "measure", "t").agg(
            F.sum("value").alias("value"), F.size(F.collect_set("core")).alias("cores"))
        return totals.withColumn("value", F.when(F.col("measure") == "cores", F.col("cores").cast("double")).otherwise(F.col("value"))).drop("cores")

    out = panels(ts.align_to_grid(series(spark, base, list(levels)), GRID, LOOKBACK_S).filter(
        (F.col("metric") != "collectd_df_df_complex") | (label("df") == "root")), levels)
    out = out.unionByName(panels(ts.counter_rate(series(spark, base, list(rates)), GRID, 60.0).filter(
        (F.col("metric") != "collectd_irq_total") | (label("irq") != "LOC")), rates))
    out = out.unionByName(panels(ts.counter_irate(series(spark, base, list(latest)), GRID, IRATE_RANGE_S), latest))
    share = V.share_of_total(ts.counter_rate(series(spark, base, cpu), GRID, 60.0), ["instance", "cpu"])
    per_core = F.concat(F.lit("cpu"), label("cpu"), F.lit("_"), label("type"))
    return out.unionByName(share.select("instance", F.lit("cpu_per_core").alias("panel"), per_core.alias("measure"), "t", F.col("share").alias("value")))


#: Measure and severity thresholds of each metric.
DB_LEVELS = {
    "db_table_live_ss_table_count": ("sstables", (100000, 500000)),
    "db_table_pending_compactions": ("pending", (10, 50)),
    "db_client_connected_native_clients": ("clients", (100, 1000)),
    "db_jvm_memory_used": ("heap_used", None),
}


def run_host_database(spark: SparkSession, base: str) -> DataFrame:
    levels = ts.align_to_grid(series(spark, base, list(DB_LEVELS)), GRID, LOOKBACK_S)
    levels = levels.filter((F.col("metric") != "db_jvm_memory_used") | (label("memory_type") == "heap"))
    out, band = sum_by(levels, ["instance", "metric"]), F.lit(None).cast("string")
    for metric, (_, thresholds) in DB_LEVELS.items():
        if thresholds:
            band = F.when(F.col("metric") == metric, V.classify(F.col("value"), thresholds)).otherwise(band)
    measure = named_by("metric", {metric: name for metric, (name, _) in DB_LEVELS.items()})
    out = out.withColumn("measure", measure).withColumn("band", band)
    return out.select("instance", "measure", "t", "value", "band")


def run_disk_used(spark: SparkSession, base: str) -> DataFrame:
    s = series(spark, base, "collectd_df_df_complex", [("type", "=", "used")])
    return sum_by(ts.align_to_grid(s, GRID, LOOKBACK_S), ["instance", "df"], name="used_bytes").select(
        "instance", "df", "t", "used_bytes")


DISK_TIMES = {
    "collectd_disk_disk_time_read_total": "disk_read_time",
    "collectd_disk_disk_time_write_total": "disk_write_time",
}


def host_details(samples_df: DataFrame, grid: ts.Grid = GRID) -> DataFrame:
    """Swap use, 5-minute load per core, disk times, protocol counters and further JVM memory per host.

    One long table of (measure, item) values; a measure that lacks a part has no row.
    """
    def select(metric, matchers=()):
        return ts.dedupe_samples(ts.select_series(samples_df, metric, matchers))

    def amount(metric, name=None, value=None):
        wanted = F.col("metric") == metric
        return F.sum(F.when(wanted if name is None else wanted & (label(name) == value), F.col("value")))

    levels = ts.align_to_grid(select(["collectd_swap", "collectd_load_midterm", "collectd_cpu_total",
                                      "db_jvm_memory_used", "db_jvm_memory_max"]), grid, LOOKBACK_S)
    hosts = levels.groupBy("instance", "t").agg(
        amount("collectd_swap", "swap", "used").alias("swap"), amount("collectd_swap").alias("all_swap"),
        amount("collectd_load_midterm").alias("load"),
        F.count_distinct(F.when(F.col("metric") == "collectd_cpu_total", label("cpu"))).alias("cores"),
        amount("db_jvm_memory_used", "memory_type", "non_heap").alias("non_heap_used"),
        amount("db_jvm_memory_max", "memory_type", "total").alias("memory_limit"))
    measures = {
        "swap_used": F.lit(100.0) * ieee.div(F.col("swap"), F.col("all_swap")),
        "load5": F.when(F.col("cores") > 0, F.lit(100.0) * ieee.div(F.col("load"), F.col("cores"))),
        "non_heap_used": F.col("non_heap_used"),
        "memory_limit": F.col("memory_limit"),
    }
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit("").alias("item"), v.alias("value"))
                      for m, v in measures.items()])
    out = hosts.select("instance", "t", F.inline(pairs)).filter(F.col("value").isNotNull())

    disks = sum_by(ts.counter_irate(select(list(DISK_TIMES), [DISK_WITH_NUMBER]), grid, IRATE_RANGE_S),
                   ["instance", "metric", "disk"])
    out = out.unionByName(disks.select("instance", "t", named_by("metric", DISK_TIMES).alias("measure"),
                                       F.col("disk").alias("item"), "value"))
    protocols = sum_by(ts.counter_rate(select("collectd_protocols_protocol_counter_total"), grid, IRATE_RANGE_S),
                       ["instance", "protocols", "type"])
    return out.unionByName(protocols.groupBy("instance", "t", F.concat_ws(" - ", "protocols", "type").alias("item")).agg(
        F.sum("value").alias("value")).withColumn("measure", F.lit("protocol")))


def run_host_details(spark: SparkSession, base: str) -> DataFrame:
    both = samples(spark, base).unionByName(samples(spark, base, "further_samples"))
    return host_details(both).select("instance", "measure", "item", "t", "value")


def disk_full_forecast(samples_df: DataFrame) -> DataFrame:
    """Used and free bytes of each disk, its growth in bytes a day, and the days until it is full.

    Growth is the slope of the straight line through all its used bytes.
    ``days_left`` is null for disks that do not grow.
    """
    disk = ["cluster", "dc", "rack", "instance", "df"]
    sizes = samples_df.filter(F.col("metric") == "collectd_df_df_complex")
    levels = ts.dedupe_samples(sizes).filter(~F.isnan("value"))
    levels = levels.select(*disk[:-1], label("df").alias("df"), label("type").alias("type"), "ts", "value")
    levels = levels.filter(~F.col("df").contains("lxcfs") & F.col("type").isin("used", "free"))
    latest = lambda kind: -F.max_by(F.when(F.col("type") == kind, -F.col("value")), F.when(F.col("type") == kind, F.struct("ts", -F.col("value"))))
    # Days from a fixed moment near the data keep the sums of squares small.
    start = F.lit(sizes.agg(F.min("ts")).first()[0]).cast("timestamp")
    day = (F.unix_micros("ts") - F.unix_micros(start)) / 86_400_000_000
    used = F.col("type") == "used"
    found = levels.groupBy(*disk).agg(latest("used").alias("used"), latest("free").alias("free"), F.when(
        F.min(F.when(used, F.col("ts"))) < F.max(F.when(used, F.col("ts"))), F.regr_slope(F.when(used, F.col("value")), F.when(used, day))).alias("growth"))
    days = F.when(F.col("growth") > 0, F.col("free") / F.col("growth"))
    return found.filter("used is not null and free is not null").withColumn("days_left", days)


def run_disk_full_forecast(spark: SparkSession, base: str) -> DataFrame:
    return disk_full_forecast(samples(spark, base))
