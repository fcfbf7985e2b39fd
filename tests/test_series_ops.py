"""Range functions, alignment and deduplication on small hand-made series."""

import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import timeseries as ts
from fleetscope.plans import latency

T0 = datetime(2026, 2, 2, 10, 0, tzinfo=timezone.utc)
T0N = T0.replace(tzinfo=None)  # collected timestamps are naive UTC


def series(spark, points, metric="m_total", labels=None):
    rows = [(metric, "c", "d", "r", "i", labels or {"k": "v"}, T0 + timedelta(seconds=s), float(v))
            for s, v in points]
    return spark.createDataFrame(
        rows, "metric string, cluster string, dc string, rack string, instance string, "
              "labels map<string,string>, ts timestamp, value double")


EXAMPLE = [(10, 100), (40, 130), (70, 10), (100, 40)]


def at(seconds):
    t = T0 + timedelta(seconds=seconds)
    return ts.Grid.of(t, t, 60)


def one(df, col="value"):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][col]


def test_rate_example(spark):
    s = ts.dedupe_samples(series(spark, EXAMPLE))
    assert one(ts.counter_rate(s, at(120), 120)) == pytest.approx(7 / 9)


def test_irate_idelta_changes_example(spark):
    s = ts.dedupe_samples(series(spark, EXAMPLE))
    assert one(ts.counter_irate(s, at(120), 120)) == pytest.approx(1.0)
    assert one(ts.sample_idelta(s, at(120), 120)) == pytest.approx(30.0)
    assert one(ts.value_changes(s, at(120), 120)) == 3
    assert one(ts.counter_irate(s, at(70), 120)) == pytest.approx(1 / 3)
    assert one(ts.sample_idelta(s, at(70), 120)) == pytest.approx(-120.0)


def test_rate_needs_two_samples(spark):
    s = ts.dedupe_samples(series(spark, [(10, 5)]))
    assert ts.counter_rate(s, at(60), 120).count() == 0
    assert one(ts.value_changes(s, at(60), 120)) == 0


def brute_rate(points, t, rng):
    inside = [(s, v) for s, v in points if t - rng <= s <= t]
    if len(inside) < 2:
        return None
    inc = inside[-1][1] - inside[0][1]
    for (_, a), (_, b) in zip(inside, inside[1:]):
        if b < a:
            inc += a
    span = inside[-1][0] - inside[0][0]
    gap = span / (len(inside) - 1)
    to_start = inside[0][0] - (t - rng)
    to_end = t - inside[-1][0]
    if inc > 0 and inside[0][1] >= 0:
        to_start = min(to_start, span * inside[0][1] / inc)
    ext = (to_start if to_start < 1.1 * gap else gap / 2) + (to_end if to_end < 1.1 * gap else gap / 2)
    return inc * (span + ext) / span / rng


def test_rate_matches_brute_force_on_grid(spark):
    # A counter with a reset and an irregular gap.
    points = [(5, 1), (33, 4), (61, 9), (95, 2), (130, 6), (250, 20), (280, 21), (301, 30)]
    grid = ts.Grid.of(T0, T0 + timedelta(seconds=360), 30)
    s = ts.dedupe_samples(series(spark, points))
    got = {int((r["t"] - T0N).total_seconds()): r["value"] for r in ts.counter_rate(s, grid, 90).collect()}
    for k in range(0, 361, 30):
        want = brute_rate(points, k, 90)
        if want is None:
            assert k not in got
        else:
            assert got[k] == pytest.approx(want), k


def test_align_lookback_and_latest(spark):
    s = ts.dedupe_samples(series(spark, [(10, 1), (50, 2), (400, 3)]))
    grid = ts.Grid.of(T0 + timedelta(seconds=60), T0 + timedelta(seconds=420), 60)
    got = {int((r["t"] - T0N).total_seconds()): r["value"] for r in ts.align_to_grid(s, grid, 300).collect()}
    # (60, 360] holds no sample, so step 360 has no row
    assert got[60] == 2 and got[300] == 2 and 360 not in got and got[420] == 3


def test_dedupe_keeps_smallest_and_counts(spark):
    df = series(spark, [(10, 5), (10, 3), (10, 3), (20, float("nan")), (20, 7)])
    rows = {r["ts"]: r for r in ts.dedupe_samples(df, counts=True).collect()}
    a = rows[T0N + timedelta(seconds=10)]
    b = rows[T0N + timedelta(seconds=20)]
    assert (a["value"], a["copies"], a["distinct_values"]) == (3.0, 3, 2)
    assert (b["value"], b["copies"]) == (7.0, 2)


def test_select_series_matchers(spark):
    df = series(spark, [(10, 1)], labels={"request_type": "read", "le": "+Inf"}).unionByName(
        series(spark, [(10, 1)], labels={"request_type": "cas_read", "le": "35"}))
    sel = ts.select_series(df, "m_total", [("request_type", "=~", "read|write"), ("le", "!=", "+Inf")])
    assert sel.count() == 0
    sel = ts.select_series(df, "m_total", [("request_type", "!~", "read"), ("missing", "=", "")])
    assert sel.count() == 1


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("step", [ts.dedupe_samples, ts.throttle_series])
def test_series_are_spread_over_all_partitions(spark, step):
    rows = series(spark, [(0, 1)]).drop("instance").crossJoin(spark.createDataFrame([(str(i),) for i in range(40)], "instance string"))
    found = step(rows).select(F.spark_partition_id().alias("p")).collect()
    assert len(found) == 40 and len({r.p for r in found}) > 4


def test_few_shuffle_partitions_still_give_small_series_partitions(spark, capsys):
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) < 200
    buckets = series(spark, EXAMPLE, "db_table_range_latency_bucket", {"le": "+Inf"})
    plan = plan_of(latency.table_latency(buckets, at(120), operations=latency.COORDINATOR_OPERATIONS), capsys)
    assert re.search(r"hashpartitioning\(metric\S*, cluster\S*, dc\S*, rack\S*, instance\S*, lkey\S*, 200\)", plan)


def test_many_shuffle_partitions_do_not_make_map_tasks_hold_their_rows(spark, capsys):
    few = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        plan = plan_of(ts.counter_irate(ts.dedupe_samples(series(spark, EXAMPLE)), at(120), 120), capsys)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", few)
    assert [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan)] == [200]


@pytest.mark.parametrize("step", [ts.counter_irate, ts.sample_idelta])
def test_last_two_samples_are_found_without_grouping(spark, capsys, step):
    assert "Aggregate" not in plan_of(step(ts.dedupe_samples(series(spark, EXAMPLE)), at(120), 120), capsys)


def test_throttling_sorts_no_unpartitioned_samples(spark, capsys):
    assert "SortAggregate" not in plan_of(ts.throttle_series(series(spark, EXAMPLE)), capsys)


def test_dedupe_counts_nan_and_null_values(spark):
    values = [None, float("nan"), 2.0, float("nan"), 1.0, 2.0]
    rows = series(spark, [(0, 0)]).drop("value").crossJoin(spark.createDataFrame([(v,) for v in values], "value double"))
    row = ts.dedupe_samples(rows, counts=True).collect()
    assert [(r["value"], r.copies, r.distinct_values) for r in row] == [(1.0, 6, 3)]
