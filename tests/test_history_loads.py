"""Samples loaded in parts against the whole, and totals of nested levels."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from fleetscope.operators import timeseries as ts
from fleetscope.operators.vectors import nested_totals
from fleetscope.plans.host import disk_full_forecast
from fleetscope.plans.history import changed_hours, read_rollup, refresh_rollup, rollup_hours, run_load_sample_history
from fleetscope.sources.history import load_samples, read_loaded, read_loads

SCHEMA = "metric string, cluster string, dc string, rack string, instance string, labels map<string,string>, ts timestamp, value double"
DAY = datetime(2026, 1, 1, 23)


def sample(metric, hour, value, labels=None, instance="i"):
    return (metric, "c", "d", "r", instance, labels, DAY + timedelta(hours=hour), value)


def test_loads_add_lower_and_repeat(spark, tmp_path):
    loads = [[sample("a", 0, 5.0), sample("a", 0, 7.0), sample("b", 0, math.nan)],
             [sample("a", 0, 4.0), sample("a", 2, 1.0), sample("b", 0, 3.0), sample("b", 0, 3.0), sample("b", 0, 3.0, {"x": "y"})],
             [sample("a", 2, 9.0)]]
    changes, rows = [], []
    for load in loads + loads[1:2]:
        rows += load
        changes.append({tuple(r) for r in load_samples(spark.createDataFrame(load, SCHEMA), str(tmp_path)).collect() if r.added or r.lowered})
        whole = ts.dedupe_samples(spark.createDataFrame(rows, SCHEMA))
        assertDataFrameEqual(read_loaded(spark, str(tmp_path)).select(whole.columns), whole)
    assert changes == [{("a", 1, 0), ("b", 1, 0)}, {("a", 1, 1), ("b", 1, 1)}, set(), set()]
    broken = spark.createDataFrame(loads[0], SCHEMA).withColumn("value", F.when(F.col("metric") == "b", F.raise_error(F.lit("lost"))).otherwise(0.0))
    with pytest.raises(Exception, match="lost"):
        load_samples(broken, str(tmp_path))
    assertDataFrameEqual(read_loaded(spark, str(tmp_path)).select(whole.columns), whole)
    assert [r.value for r in read_loaded(spark, str(tmp_path), start=date(2026, 1, 2)).collect()] == [1.0]
    assert read_loaded(spark, str(tmp_path), start=date(2027, 1, 2)).count() == 0


def test_a_load_without_samples_changes_nothing(spark, tmp_path):
    for load in ([], [sample("a", 0, 5.0)], []):
        changed = load_samples(spark.createDataFrame(load, SCHEMA), str(tmp_path))
        assert [tuple(r) for r in changed.collect()] == [("a", 1, 0)] * len(load)
    assert read_loaded(spark, str(tmp_path)).count() == 1


def test_refreshed_rollup_equals_the_whole(spark, tmp_path):
    loads = [[sample("a_total", 0, 5.0), sample("a_total", 0.5, 7.0), sample("a_total", 3, 9.0), sample("b", 0, math.nan)],
             [sample("a_total", 2, math.nan), sample("a_total", 1, 8.0), sample("b", 0, 3.0), sample("b", 0, 3.0, {"x": "y"}, None)],
             [sample("a_total", 0.5, 6.0), sample("a_total", 3.5, 1.0)], [sample("b", 0, 4.0)]]
    history, folder, rows = f"{tmp_path}/history", f"{tmp_path}/rollup", []
    for number, load in enumerate(loads):
        rows += load
        load_samples(spark.createDataFrame(load, SCHEMA), history)
        if number != 1:  # the second load waits for the refresh after the third
            refresh_rollup(spark, history, folder)
            whole = rollup_hours(spark.createDataFrame(rows, SCHEMA))
            assertDataFrameEqual(read_rollup(spark, folder).select(whole.columns), whole)
    computed = spark.read.parquet(f"{folder}/hours").groupBy("number").count().collect()
    assert {tuple(r) for r in computed} == {(0, 3), (1, 4), (2, 2)}


def test_changed_hours_are_found_without_a_join(spark, tmp_path, capsys):
    for value in (5.0, 4.0):
        load_samples(spark.createDataFrame([sample("a", 0, value), sample("a", 0.5, 1.0), sample("a", 0.5, 1.0, None, None), sample("a", -2, 1.0)], SCHEMA), str(tmp_path))
    found = changed_hours(read_loads(spark, str(tmp_path), [1]).withColumn("hour", F.date_trunc("hour", "ts")))
    assert [r.value for r in found.sort("ts").collect()] == [4.0, 1.0]
    capsys.readouterr()
    found.explain()
    assert "Join" not in capsys.readouterr().out


def test_stored_samples_are_counted_once(spark, sf001):
    table = spark.read.parquet(f"{sf001}/prom_samples.parquet")
    found = run_load_sample_history(spark, sf001).agg(F.sum("arrived"), F.sum("added"), F.sum("late")).first()
    late = table.filter(F.col("ts") < F.date_trunc("hour", "received_at")).count()
    assert tuple(found) == (table.count(), ts.dedupe_samples(table).count(), late)


def test_same_named_racks_stay_apart(spark):
    rows = [("c1", "d1", "r", "a", 0, 1.0, None), ("c1", "d2", "r", "b", 0, 2.0, 5.0), ("c2", "d1", "r", "c", 0, 4.0, None), ("c2", "d1", "r", "c", 0, 8.0, None)]
    v = spark.createDataFrame(rows, "cluster string, dc string, rack string, instance string, t int, x double, y double")
    found = {tuple(r) for r in nested_totals(v, ["x", "y"]).collect()}
    nodes = [(("c1", "d1", "r", "a"), 1.0, None), (("c1", "d2", "r", "b"), 2.0, 5.0), (("c2", "d1", "r", "c"), 12.0, None)]
    expected = {("fleet", None, None, None, None, 0, 15.0, 5.0), ("cluster", "c1", None, None, None, 0, 3.0, 5.0), ("cluster", "c2", None, None, None, 0, 12.0, None)}
    for depth, level in ((2, "dc"), (3, "rack"), (4, "instance")):
        expected |= {(level, *(name[:depth] + (None,) * (4 - depth)), 0, x, y) for name, x, y in nodes}
    assert found == expected


def test_disk_forecast(spark):
    gb = 1e9
    disk = lambda df, kind, *values: [sample("collectd_df_df_complex", 24 * day, v * gb, {"df": df, "type": kind}) for day, v in enumerate(values)]
    rows = disk("root", "used", 1, 2, 3) + disk("root", "free", 9, 8, 6) + disk("old", "used", 5, 4) + disk("old", "free", 1, 2) + disk("new", "used", 1)
    rows += disk("new", "free", 1) + disk("half", "used", 1, 2) + disk("lxcfs", "used", 1, 2) + disk("lxcfs", "free", 1, 1) + disk("root", "used", math.nan)
    found = {r.df: (r.used / gb, r.free / gb, r.growth and round(r.growth / gb, 9), r.days_left and round(r.days_left, 9)) for r in disk_full_forecast(
        spark.createDataFrame(rows + rows[:3], SCHEMA)).collect()}
    assert found == {"root": (3, 6, 1, 6), "old": (4, 2, -1, None), "new": (1, 1, None, None)}
