"""Samples stored by series: the same rates as from plain samples, without a shuffle and from the needed dates."""

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from fleetscope.operators import timeseries as ts
from fleetscope.sources.history import read_by_series, save_by_series

SCHEMA = "metric string, cluster string, dc string, rack string, instance string, labels map<string,string>, ts timestamp, value double"
START = datetime(2026, 1, 1, 22, tzinfo=timezone.utc)


def test_rates_need_no_shuffle(spark, tmp_path):
    rows = [(metric, "c", None, "r", host, labels, START + timedelta(minutes=m), float(m % 50))
            for metric in ("a_total", "b_total") for host in ("i", "j", None) for labels in (None, {"x": "1"}) for m in range(240)]
    samples = spark.createDataFrame(rows + rows[:100], SCHEMA)
    table = f"samples_{uuid.uuid4().hex}"
    save_by_series(samples, table, str(tmp_path / "samples"), buckets=4)
    assert spark.table(table).count() == len(rows)

    grid = ts.Grid.of("2026-01-02T00:30:00+00:00", "2026-01-02T01:00:00+00:00", 60)
    stored = read_by_series(spark, table, start="2026-01-02 00:00:00").filter(F.col("metric") == "a_total")
    found = ts.counter_rate(stored, grid)
    assertDataFrameEqual(found, ts.counter_rate(ts.dedupe_samples(ts.select_series(samples, "a_total")), grid))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert {r.name.split("date=")[1][:10] for r in stored.select(F.input_file_name().alias("name")).distinct().collect()} == {"2026-01-02"}
