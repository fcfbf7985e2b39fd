"""Metric snapshots built from raw observations, and collector reply statistics.

Raw request events are summarised per host, metric and fixed window with
ordinary grouped aggregation; running totals then run over the (small) table
of windows, so no task ever holds more than one window of one metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TAUS_S = {"m1": 60.0, "m5": 300.0, "m15": 900.0}


def dedupe_events(events: DataFrame, key: str = "event_id", received: str = "received_at") -> DataFrame:
    """One row per event id: the earliest delivery."""
    rest = F.struct(*[c for c in events.columns if c != key])
    return events.groupBy(key).agg(F.min_by(rest, F.struct(received, *[
        c for c in events.columns if c not in (key, received)])).alias("_e")).select(key, "_e.*")


def summarize_observations(events: DataFrame, every_s: int = 30, bounds_us=(35,)) -> DataFrame:
    """Timer snapshots per host, name and epoch-aligned window of ``every_s``.

    ``n`` events in the window; ``count`` running total up to the window end;
    ``min``, ``max``, ``mean``, ``p50``, ``p99`` of the durations in µs
    (nulls ignored; percentiles are the exact lower percentile); ``b<bound>``
    running count at or below each bound and ``binf`` running count of all.
    """
    us = F.col("duration_ns").cast("double") / 1000.0
    d = events.withColumn("window_start", F.timestamp_seconds(
        F.floor(F.unix_seconds("ts") / F.lit(every_s)) * F.lit(every_s))).withColumn("_us", us)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.min("_us").alias("min"),
        F.max("_us").alias("max"),
        F.avg("_us").alias("mean"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _us)").alias("p50"),
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY _us)").alias("p99"),
    ]
    aggs += [F.count_if(F.col("duration_ns") <= F.lit(1000 * b)).alias(f"_w{b}") for b in bounds_us]
    g = d.groupBy("host", "name", "window_start").agg(*aggs)
    run = Window.partitionBy("host", "name").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("count", F.sum("n").over(run))
    for b in bounds_us:
        g = g.withColumn(f"b{b}", F.sum(f"_w{b}").over(run)).drop(f"_w{b}")
    return g.withColumn("binf", F.col("count"))


SKETCH_SIZE = 2000


def summarize_latency(events: DataFrame, every_s: int = 300, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Mergeable summary of the durations per host, name and epoch-aligned window of ``every_s``.

    ``latency`` is a quantile sketch of ``duration_ns``.  It holds at most a few
    times ``sketch_size`` numbers however many events there were, and with the
    default size a quantile's rank is off by about 0.15 % of the events.
    Events without a duration are left out.
    """
    start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / every_s) * every_s)
    timed = events.filter(F.col("duration_ns").isNotNull())
    return timed.groupBy("host", "name", start.alias("window_start")).agg(F.kll_sketch_agg_bigint("duration_ns", sketch_size).alias("latency"))


def latency_percentiles(summaries: DataFrame, by, qs=(0.5, 0.95, 0.99), sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Quantiles ``qs`` per group ``by`` from summaries alone: ``q``, ``n`` (exact) and ``latency_us``."""
    merged = summaries.groupBy(*by).agg(F.kll_merge_agg_bigint("latency", sketch_size).alias("latency"))
    values = F.kll_sketch_get_quantile_bigint("latency", F.array(*map(F.lit, qs)))
    each = F.explode(F.arrays_zip(F.array(*map(F.lit, qs)).alias("q"), values.alias("ns"))).alias("each")
    found = merged.select(*by, F.kll_sketch_get_n_bigint("latency").alias("n"), each)
    return found.select(*by, "each.q", "n", (F.col("each.ns") / 1000).alias("latency_us"))


def meter_rates(events: DataFrame, at) -> DataFrame:
    """Mean rate and 1, 5 and 15 minute exponentially weighted rates at ``at``.

    ``mean`` = events / seconds from the first event to ``at``; ``mK`` =
    sum over events of exp(-age / tau) / tau.  Events after ``at`` are left out.
    """
    at_col = F.lit(at).cast("timestamp")
    d = events.filter(F.col("ts") <= at_col)
    age = (F.unix_micros(at_col) - F.unix_micros("ts")) / F.lit(1e6)
    aggs = [F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first")]
    aggs += [F.sum(F.exp(-age / F.lit(tau)) / F.lit(tau)).alias(k) for k, tau in TAUS_S.items()]
    g = d.groupBy("host", "name").agg(*aggs)
    span = (F.unix_micros(at_col) - F.unix_micros("_first")) / F.lit(1e6)
    mean = F.when(span > 0, F.col("_n") / span).otherwise(F.lit(float("nan")))
    return g.select("host", "name", mean.alias("mean"), *TAUS_S.keys())


def is_error_reply(reply) -> F.Column:
    """A reply is an error when, after leading white space, it starts with -1."""
    return F.regexp_replace(reply, r"^\s+", "").startswith("-1")


def delivery_stats(replies: DataFrame) -> DataFrame:
    """Successes, errors and missing replies per host and connection, plus
    failed health checks (an error or no reply to HEALTHCHECK)."""
    err = is_error_reply(F.col("reply"))
    none = F.col("reply").isNull()
    hc = F.col("command") == "HEALTHCHECK"
    return replies.groupBy("host", "conn_id").agg(
        F.count_if(~none & ~err).alias("successes"),
        F.count_if(~none & err).alias("errors"),
        F.count_if(none).alias("no_reply"),
        F.count_if(hc & (none | err)).alias("failed_health_checks"),
    )


def record_json(name, ts, tags, record_type, data_json, mapping_id=None) -> F.Column:
    """An archive record as JSON text; ``data_json`` is JSON text (or null)."""
    opts = {"ignoreNullFields": "false"}
    base = [name.alias("name"), F.unix_millis(ts).alias("timestamp"), tags.alias("tags"),
            record_type.alias("insightType")]
    if mapping_id is None:
        meta = F.to_json(F.struct(*base), opts)
    else:
        meta = F.when(mapping_id.isNull(), F.to_json(F.struct(*base), opts)).otherwise(
            F.to_json(F.struct(*base, mapping_id.alias("insightMappingId")), opts))
    return F.concat(F.lit('{"metadata":'), meta, F.lit(',"data":'), F.coalesce(data_json, F.lit("null")), F.lit("}"))


def custom_events(df: DataFrame, name, ts, tags, data, record_type) -> DataFrame:
    """Any user table as EVENT or LOG records (``record`` is the JSON text)."""
    data_json = F.to_json(data, {"ignoreNullFields": "false"})
    return df.withColumn("record_type", record_type).withColumn(
        "record", record_json(name, ts, tags, F.col("record_type"), data_json))

