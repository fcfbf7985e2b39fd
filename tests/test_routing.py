"""Name normalisation and allow/deny routing."""

from datetime import datetime

import pytest

NS = "org.example.db.metrics"
START = datetime(2026, 1, 1)

NAMES = [
    (f"{NS}.Table.LiveSSTableCount", f"{NS}.table.live_ss_table_count"),
    (f"{NS}.ClientRequest.Latency.Read-LOCAL_ONE", f"{NS}.client_request.latency.read.local_one"),
    (f"{NS}.ClientRequest.Latency.CASRead", f"{NS}.client_request.latency.cas_read"),
    (f"{NS}.Streaming.IncomingBytes./10.0.0.2", f"{NS}.streaming.incoming_bytes.10.0.0.2"),
    ("jvm.gc.G1-Young-Generation.time", "jvm.gc.g1_young_generation.time"),
    ("jvm.gc.ParNew.count", "jvm.gc.parnew.count"),
    ("a , b c", "a.b_c"),
]


def test_thinning_factor():
    from fleetscope.operators.shaping import thinning_factor

    assert [thinning_factor(a, b) for a, b in [(30, 300), (10, 20), (45, 600), (30, 10)]] == [10, 2, 6, 1]
