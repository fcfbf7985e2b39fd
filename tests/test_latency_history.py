"""Percentiles from stored summaries against sorted durations."""

import random
from datetime import datetime, timedelta

from fleetscope.operators import observations as O
from fleetscope.plans.observations import events, run_event_latency_history


def within(durations, q, value, error):
    n = len(durations)
    return sum(d <= value for d in durations) >= (q - error) * n - 1 and sum(d < value for d in durations) <= (q + error) * n + 1


def test_merged_summaries_stay_within_the_error(spark):
    rng = random.Random(6)
    start = datetime(2026, 1, 1, 10)
    made = [("h", name, start + timedelta(seconds=rng.random() * 7200), rng.choice([1000, int(rng.lognormvariate(12, 2))]))
            for name in ("a", "b") for _ in range(30_000)]
    rows = spark.createDataFrame(made + [("h", "c", start, None), ("h", "d", start, 7)], "host string, name string, ts timestamp, duration_ns long")
    summaries = O.summarize_latency(rows, 300, 400)
    assert summaries.count() == 2 * 24 + 1
    found = O.latency_percentiles(summaries, ["name"], (0.01, 0.5, 0.99, 1.0), 400).collect()
    assert {(r.name, r.n) for r in found} == {("a", 30_000), ("b", 30_000), ("d", 1)} and len(found) == 12
    for name in "abd":
        durations = [d / 1000 for _, n, _, d in made if n == name] or [0.007]
        own = [r for r in found if r.name == name]
        assert all(within(durations, r.q, r.latency_us, 0.02) for r in own)
        values = [r.latency_us for r in sorted(own, key=lambda r: r.q)]
        assert values == sorted(values) and min(durations) <= values[0] and values[-1] == max(durations)


def test_stored_events(spark, sf001):
    found = run_event_latency_history(spark, sf001).collect()
    nodes = {r.host: r.cluster for r in spark.read.parquet(f"{sf001}/fleet_nodes.parquet").collect()}
    groups = {}
    for e in events(spark, sf001).filter("duration_ns is not null").collect():
        groups.setdefault((nodes.get(e.host, ""), e.name, e.ts.replace(minute=0, second=0, microsecond=0)), []).append(e.duration_ns / 1000)
    assert len(found) == 3 * len(groups)
    assert all(r.n == len(groups[r.cluster, r.name, r.hour]) and within(groups[r.cluster, r.name, r.hour], r.q, r.latency_us, 0.005) for r in found)
