"""Ordered relabel rules: each action, and per-label-set relabelling against per-row relabelling."""

from pyspark.sql import functions as F

from fleetscope.functions.series import label_key, labels_text
from fleetscope.operators import relabel as RL

SCHEMA = "metric string, labels map<string,string>, value double"

ROWS = [
    ("m_total", {"a": "x", "b": "1"}, 1.0),
    ("m_total", {"a": "x", "b": "1"}, 2.0),  # same label set again
    ("m_total", {"a": "y"}, 3.0),  # no b label
    ("other", None, 4.0),  # no labels at all
    ("m_rate_mean", {"a": "x"}, 5.0),
]


def frame(spark):
    return RL.with_name_label(spark.createDataFrame(ROWS, SCHEMA))


def as_sets(df):
    out = df.select(F.col("labels")["__name__"].alias("n"), labels_text(label_key(
        F.map_filter("labels", lambda k, v: k != "__name__"))).alias("l"), "value")
    return sorted((r["n"], r["l"], r["value"]) for r in out.collect())


def test_replace_joins_sources_and_empty_result_removes(spark):
    rules = [RL.RelabelRule("replace", ("a", "b"), "(x);(1)", "ab", "$1-$2"),
             RL.RelabelRule("replace", ("a",), "y", "a", "")]
    got = as_sets(RL.relabel(frame(spark), rules))
    assert ("m_total", "a=x,ab=x-1,b=1", 1.0) in got
    # 'y' matches and the empty replacement removes label a
    assert ("m_total", "", 3.0) in got
    assert ("other", "", 4.0) in got


def test_drop_and_keep(spark):
    dropped = as_sets(RL.relabel(frame(spark), [RL.RelabelRule("drop", ("__name__",), ".*rate_mean")]))
    assert [r[0] for r in dropped].count("m_rate_mean") == 0 and len(dropped) == 4
    kept = as_sets(RL.relabel(frame(spark), [RL.RelabelRule("keep", ("a",), "x")]))
    assert sorted(r[2] for r in kept) == [1.0, 2.0, 5.0]


def test_labeldrop_and_labelkeep(spark):
    got = as_sets(RL.relabel(frame(spark), [RL.RelabelRule("labeldrop", (), "b")]))
    assert ("m_total", "a=x", 1.0) in got
    got = as_sets(RL.relabel(frame(spark), [RL.RelabelRule("labelkeep", (), "__name__|a")]))
    assert ("m_total", "a=x", 2.0) in got


def test_per_label_set_equals_per_row(spark):
    rules = [RL.RelabelRule("drop", ("__name__",), ".*rate_mean"),
             RL.RelabelRule("replace", ("__name__", "a"), "m_(.*);(.*)", "__name__", "new_$1_$2"),
             RL.RelabelRule("labeldrop", (), "b")]
    per_row = as_sets(RL.relabel(frame(spark), rules))
    series = RL.relabel_series(frame(spark), rules)
    per_set = sorted((r["metric"], r["l"], r["value"]) for r in series.select(
        "metric", labels_text(label_key("labels")).alias("l"), "value").collect())
    assert per_set == per_row
    assert len(per_set) == 4


def test_agent_series_are_named_by_their_parts(spark):
    ns = "org.example.db.metrics."
    cases = [  # exported name, dotted name, expected name and labels
        ("collectd_dbagent_micros_bucket_103", ns + "client_request.latency.read.one", "db_client_request_latency_cl_bucket", "cl=one,le=103,request_type=read"),
        ("collectd_dbagent_histogram_p99", ns + "table.read_latency.ks.t1", "db_table_read_latency", "keyspace=ks,quantile=.99,table=t1"),
        ("collectd_dbagent_counter_total", ns + "streaming.out.10.0.0.7", "db_streaming_out_total", "peer_ip=10.0.0.7"),
        ("collectd_dbagent_gauge", ns + "thread_pools.pending_tasks.request.mutation", "db_thread_pools_pending_tasks", "pool_name=mutation,pool_type=request"),
        ("collectd_dbagent_gauge", ns + "thread_pools.pending_tasks.transport.native.transport.requests", "db_thread_pools_pending_tasks", "pool_name=native,pool_type=transport"),
        ("collectd_dbagent_gauge", "jvm.memory.pools.eden.used", "db_jvm_memory_pool_used", "pool_name=eden"),
        ("collectd_dbagent_gauge", ns + "table.read_latency", None, None),
        ("collectd_dbagent_meter_rate_1m", ns + "cql.count", None, None),
        ("collectd_dbagent_total_sum", ns + "cql.count", "db_cql_count_sum", ""),
        ("collectd_dbagent_bucket_x_total", ns + "cql.count", "db_cql_count_total", ""),
        ("collectd_dbagent_gauge", ns + "unknown.thing", "collectd_dbagent_gauge", ""),
        ("collectd_load", None, "collectd_load", ""),
    ]
    rows = [(name, {"dbagent": dotted} if dotted else None, float(i)) for i, (name, dotted, _, _) in enumerate(cases)]
    got = RL.name_agent_series(spark.createDataFrame(rows + rows[:1], SCHEMA)).select(
        "metric", labels_text(label_key(F.map_filter("labels", lambda k, v: k != "dbagent"))).alias("l"), "value").collect()
    assert sorted((r["value"], r["metric"], r["l"]) for r in got) == sorted(
        [(float(i), n, l) for i, (_, _, n, l) in enumerate(cases) if n] + [(0.0, *cases[0][2:])])
