"""Fault reports against reference SQL on stored tables, and on small rows made up for the test."""

import datetime as dt
import math
import re

import pytest

from fleetscope.plans import diagnosis as D
from fleetscope.plans.rule_review import filter_rule_impact
from fleetscope.plans.sql import load

from conftest import assert_same, duck

NODE = ["cluster", "dc", "rack", "instance"]
CASES = [
    ("node_incidents", D.run_node_incidents, ["uptime_samples", "prom_samples", "further_samples"], [*NODE, "kind", "from_ts", "to_ts"]),
    ("slow_nodes", D.run_slow_nodes, ["further_samples"], [*NODE, "op", "node_us", "others_us", "ratio"]),
    ("latency_correlates", D.run_latency_correlates, ["prom_samples", "further_samples"],
     [*NODE, "metric", "labels_text", "steps", "correlation"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,tables,cols", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, data_root, folder, name, run, tables, cols):
    base = f"{data_root}/{folder}"
    got = run(spark, base)
    assert got.count() > 0
    assert_same(got, duck(base, load(name), tables), cols)


SAMPLE = "cluster string, dc string, rack string, instance string, metric string, labels map<string,string>, ts timestamp, value double"
START = dt.datetime(2026, 2, 2, 11, 0)


def at(s):
    return START + dt.timedelta(seconds=s)


def incidents(spark, uptime, others=()):
    rows = lambda found: spark.createDataFrame([("c", "d", "r", n, D.UPTIME, None, at(s), float(v)) for n, s, v in found], SAMPLE)
    return {(r.instance, r.kind, (r.from_ts - START).total_seconds(), r.to_ts and (r.to_ts - START).total_seconds())
            for r in D.node_incidents(rows(uptime), [rows(others)]).collect()}


def test_silences_and_restarts_by_hand(spark):
    # exactly 300 s is no silence; a sample of another table breaks one; NaN and the larger of two values don't count
    uptime = [("a", 0, 50), ("a", 300, 350), ("a", 601, 10), ("a", 601, 900), ("a", 700, math.nan), ("a", 900, 309),
              ("b", 0, 5), ("b", 800, 805), ("b", 1000, 3), ("late", 1200, 1)]
    assert incidents(spark, uptime, [("b", 290, 0), ("b", 580, 0)]) == {
        ("a", "silence", 300, 601), ("a", "restart", 300, 601), ("b", "restart", 800, 1000)}
    assert incidents(spark, uptime + [("late", 1201, 2)]) == {
        ("a", "silence", 300, 601), ("a", "restart", 300, 601), ("a", "silence", 900, None),
        ("b", "silence", 0, 800), ("b", "restart", 800, 1000)}
    assert incidents(spark, []) == set()


def test_a_silent_peer_and_a_missing_bucket(spark):
    # counters rising by the given amount each minute; "idle" serves nothing and "alone" has no peer
    rises = {("c", "fast"): {"10": 100, "20": 100, "+Inf": 100}, ("c", "slow"): {"20": 0, "40": 100, "+Inf": 100},
             ("c", "idle"): {"10": 0, "+Inf": 0}, ("alone", "x"): {"10": 1, "+Inf": 1}}
    rows = [(c, "d", "r", n, "db_keyspace_read_latency_bucket", {"le": le, "keyspace": "k"}, at(60 * i), float(1000 + rise * i))
            for (c, n), by_le in rises.items() for le, rise in by_le.items() for i in range(10)]
    got = {r.instance: r for r in D.slow_nodes(spark.createDataFrame(rows + rows, SAMPLE)).collect()}
    assert math.isclose(got["fast"].node_us, 9.9) and math.isclose(got["fast"].others_us, 39.8)
    assert math.isclose(got["slow"].node_us, 39.8) and math.isclose(got["slow"].ratio, 39.8 / 9.9)
    assert math.isnan(got["idle"].node_us) and got["idle"].others_us > 30
    assert math.isclose(got["x"].node_us, 9.9) and got["x"].others_us is None and got["x"].ratio is None


def plain_route(names, rules):
    """Route by the last rule found in either name, one rule at a time."""
    best = []
    for name in names:
        last = (0, False, True)
        for k, (policy, pattern, scope) in enumerate(rules):
            if re.search(pattern, name, re.I):
                last = (k, policy == "deny", scope == "global")
        best.append(last)
    _, deny, everywhere = max(best)
    return "live_only" if not everywhere else "drop" if deny else "both"


def test_rule_impact_equals_rerouting_without_each_rule(spark):
    names = {"jvm.fd.usage": 3, "jvm.gc": 1, "a.readLatency": 2, "a.writes": 5, "A.WRITES": 1, "b": 1}
    clean = {"a.readLatency": "a.read_latency", "A.WRITES": "a.writes"}
    # in version 2 the second rule only takes effect as long as another one stands before it
    versions = {1: [("deny", "jvm", "global"), ("allow", "fd", "global"), ("deny", "read_lat", "datalog"), ("deny", "latency", "global"),
                    ("allow", "writes", "global")],
                2: [("deny", "nothing", "global"), ("allow", "readL", "datalog")], 3: [("deny", "a", "datalog")]}
    rows = [(v, 10 * i, f" {p.upper()}", pattern, f"{s} ") for v, rules in versions.items() for i, (p, pattern, s) in enumerate(rules)]
    bad = [(1, 5, "block", "a", "global"), (3, 7, "deny", "(open", "global"), (4, 0, "deny", "a", "everywhere")]
    snapshots = spark.createDataFrame([(n,) for n, times in names.items() for _ in range(times)], "name string")
    table = spark.createDataFrame(rows + rows + bad, "version int, idx int, policy string, pattern string, scope string")
    want = {(v, i, False, 0, 0, 0) for v, i, *_ in bad}
    for v, rules in versions.items():
        for i, (_, pattern, _) in enumerate(rules):
            both = {n: (n, clean.get(n, n)) for n in names}
            matched = [n for n in names if any(re.search(pattern, x, re.I) for x in both[n])]
            changed = [n for n in names if plain_route(both[n], rules) != plain_route(both[n], rules[:i] + rules[i + 1:])]
            want.add((v, 10 * i, True, len(matched), len(changed), sum(names[n] for n in changed)))
    assert {tuple(r) for r in filter_rule_impact(snapshots, table).collect()} == want
    assert (2, 0, True, 0, 1, 2) in want
