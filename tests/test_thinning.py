"""Thinning by snapshot time against numbering the times of each host one by one."""

from datetime import datetime, timedelta

from fleetscope.operators.shaping import thin_by_time


def test_every_third_time_of_each_host(spark):
    start = datetime(2026, 1, 1)
    times = {"hot": [start + timedelta(minutes=7 * n) for n in range(200)], "one": [start], None: [start + timedelta(hours=n) for n in range(7)]}
    rows = [(host, at, name) for host, all_times in times.items() for at in all_times for name in ("a", "b", None)]
    rows += [("one", None, "late")] * 2 + rows[:5]
    expected = [r for r in rows if r[1] in times[r[0]][::3]]
    found = thin_by_time(spark.createDataFrame(rows, "host string, ts timestamp, name string"), 3)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert thin_by_time(spark.createDataFrame([], "host string, ts timestamp"), 3).count() == 0
