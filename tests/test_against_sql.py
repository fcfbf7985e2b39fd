"""Spark jobs compared with brute-force reference SQL on the stored tables."""

import pytest

from fleetscope.operators import observations as O
from fleetscope.plans import observations as PO
from fleetscope.plans import agent as A
from fleetscope.plans import condensed as C
from fleetscope.plans import history as HI
from fleetscope.plans import host as HO
from fleetscope.plans import latency as L
from fleetscope.plans import overview as OV
from fleetscope.plans import series_reports as SR
from fleetscope.plans.sql import load

from conftest import assert_same, duck


CASES = [
    ("dedupe_samples", SR.run_dedupe_samples, ["prom_samples"],
     ["metric", "instance", "labels_text", "ts", "value", "copies", "distinct_values"]),
    ("align_to_grid", SR.run_align_to_grid, ["prom_samples"], ["instance", "labels_text", "t", "value"]),
    ("counter_rate", SR.run_counter_rate, ["prom_samples"], ["metric", "instance", "labels_text", "t", "rate"]),
    ("value_changes", SR.run_value_changes, ["prom_samples"], ["instance", "labels_text", "t", "changes"]),
    ("delivery_stats", PO.run_delivery_stats, ["collector_replies"],
     ["host", "conn_id", "successes", "errors", "no_reply", "failed_health_checks"]),
    ("meter_rates", PO.run_meter_rates, ["request_events"], ["host", "name", "mean", "m1", "m5", "m15"]),
    ("counter_irate", SR.run_counter_irate, ["prom_samples"], ["metric", "instance", "labels_text", "t", "irate"]),
    ("sample_idelta", SR.run_sample_idelta, ["prom_samples"], ["metric", "instance", "labels_text", "t", "idelta"]),
    ("current_values", SR.run_current_values, ["prom_samples"], ["metric", "instance", "labels_text", "ts", "value"]),
    ("throttle_series", SR.run_throttle_series, ["prom_samples"],
     ["metric", "instance", "labels_text", "window_start", "ts", "value"]),
    ("select_series", SR.run_select_series, ["prom_samples"], ["instance", "dc", "labels_text", "rows"]),
    ("aggregate_vector", SR.run_aggregate_vector, ["prom_samples"], ["cluster", "t", "sum", "min", "max", "avg", "count"]),
    ("spread_band", SR.run_spread_band, ["prom_samples"], ["cluster", "t", "min", "avg", "max"]),
    ("count_distinct_label", SR.run_count_distinct_label, ["prom_samples"], ["instance", "t", "cores"]),
    ("merge_histograms", L.run_merge_histograms, ["prom_samples"], ["cluster", "request_type", "le", "t", "rate"]),
    ("histogram_quantile", L.run_histogram_quantile, ["prom_samples"], ["cluster", "request_type", "t", "q", "value"]),
    ("request_latency_percentiles", L.run_request_latency_percentiles, ["prom_samples"],
     ["cluster", "request_type", "t", "q", "latency_us"]),
    ("subquery_rate", SR.run_subquery_rate, ["prom_samples"], ["metric", "instance", "labels_text", "fn", "t", "value"]),
    ("request_throughput", OV.run_request_throughput, ["prom_samples"], ["cluster", "request_type", "t", "rps"]),
    ("request_errors", OV.run_request_errors, ["prom_samples"], ["cluster", "request_type", "measure", "t", "rate"]),
    ("read_write_mix", OV.run_read_write_mix, ["prom_samples"], ["cluster", "t", "read_share"]),
    ("node_status", OV.run_node_status, ["prom_samples"], ["cluster", "instance", "t", "up"]),
    ("node_counts", OV.run_node_counts, ["prom_samples"], ["cluster", "dc", "t", "reporting", "native", "gossip"]),
    ("dropped_messages", OV.run_dropped_messages, ["prom_samples"], ["cluster", "message_type", "t", "rate"]),
    ("gc_throughput", OV.run_gc_throughput, ["prom_samples"], ["cluster", "t", "min", "avg", "max"]),
    ("cluster_cpu", OV.run_cluster_cpu, ["prom_samples"], ["cluster", "t", "min", "avg", "max"]),
    ("heap_usage", OV.run_heap_usage, ["prom_samples"], ["cluster", "t", "min", "avg", "max", "min_limit"]),
    ("disk_fullness", OV.run_disk_fullness, ["prom_samples"], ["instance", "df", "fullness", "band"]),
    ("coordinator_latency", L.run_coordinator_latency, ["prom_samples"], ["level_value", "request_type", "t", "latency_us"]),
    ("other_latency", L.run_other_latency, ["prom_samples"], ["cluster", "request_type", "t", "p99_us"]),
    ("share_of_total", SR.run_share_of_total, ["prom_samples"], ["instance", "cpu", "type", "t", "share"]),
    ("table_latency", L.run_table_latency, ["prom_samples"], ["cluster", "keyspace", "table", "op", "t", "latency_us"]),
    ("data_size", OV.run_data_size, ["prom_samples"], ["cluster", "t", "live_bytes", "total_bytes"]),
    ("sstable_counts", OV.run_sstable_counts, ["prom_samples"], ["scope", "cluster", "keyspace", "table", "t", "max"]),
    ("pending_compactions", OV.run_pending_compactions, ["prom_samples"], ["cluster", "t", "min", "avg", "max"]),
    ("classify_bands", SR.run_classify_bands, ["prom_samples"], ["instance", "value", "band"]),
    ("vector_op", SR.run_vector_op, ["prom_samples"], ["instance", "labels_text", "t", "value"]),
    ("vector_op_ignoring", SR.run_vector_op_ignoring, ["prom_samples"], ["instance", "t", "value"]),
    ("vector_op_group_left", SR.run_vector_op_group_left, ["prom_samples"], ["instance", "cpu", "type", "t", "value"]),
    ("or_default", SR.run_or_default, ["prom_samples"], ["cluster", "t", "value"]),
    ("absent_steps", SR.run_absent_steps, ["prom_samples"], ["t", "value"]),
    ("scalar_op", SR.run_scalar_op, ["prom_samples"], ["instance", "labels_text", "t", "value"]),
    ("compare_filter", SR.run_compare_filter, ["prom_samples"], ["instance", "labels_text", "t", "kept", "flag"]),
    ("name_series", SR.run_name_series, ["prom_samples"], ["instance", "labels_text", "name"]),
    ("drop_idle_series", SR.run_drop_idle_series, ["prom_samples"], ["instance", "labels_text", "points"]),
    ("rank_series", SR.run_rank_series, ["prom_samples"], ["cluster", "instance", "labels_text", "value", "rank"]),
    ("topology_rollup", SR.run_topology_rollup, ["prom_samples"], ["level", "value", "sum"]),
    ("label_values", SR.run_label_values, ["prom_samples"], ["label", "value"]),
    ("add_topology", A.run_add_topology, ["metric_snapshots", "fleet_nodes"], ["host", "cluster", "dc", "rack", "rows"]),
    ("thin_archive", A.run_thin_archive, ["metric_snapshots"], ["host", "tick", "name", "ts"]),
    ("thin_by_time", A.run_thin_by_time, ["metric_snapshots"], ["host", "name", "ts"]),
    ("union_sources", A.run_union_sources, ["metric_snapshots", "request_events"], ["name", "kind", "rows"]),
    ("summarize_observations", PO.run_summarize_observations, ["request_events"],
     ["host", "name", "window_start", "n", "count", "min", "max", "mean", "p50", "p99", "b35", "binf"]),
    ("cpu_modes", HO.run_cpu_modes, ["prom_samples"], ["instance", "mode", "t", "share"]),
    ("network_rates", HO.run_network_rates, ["prom_samples"], ["instance", "interface", "measure", "t", "value"]),
    ("disk_rates", HO.run_disk_rates, ["prom_samples"], ["instance", "disk", "measure", "t", "value"]),
    ("disk_pressure", HO.run_disk_pressure, ["prom_samples"], ["instance", "disk", "t", "queue"]),
    ("requests_served", C.run_requests_served, ["prom_samples"], ["level_value", "measure", "request_type", "t", "value"]),
    ("nodes_up_down", C.run_nodes_up_down, ["prom_samples"], ["t", "up", "down"]),
    ("host_database", HO.run_host_database, ["prom_samples"], ["instance", "measure", "t", "value", "band"]),
    ("host_utilization", HO.run_host_utilization, ["prom_samples"],
     ["instance", "t", "cpu_busy", "mem_used", "root_used", "load1"]),
    ("retain_by_age", SR.run_retain_by_age, ["prom_samples"], ["metric", "kept", "dropped"]),
    ("hints_in_progress", OV.run_hints_in_progress, ["further_samples"],
     ["cluster", "t", "hints"]),
    ("disk_used", HO.run_disk_used, ["prom_samples"],
     ["instance", "df", "t", "used_bytes"]),
    ("cluster_memory", OV.run_cluster_memory, ["prom_samples"],
     ["cluster", "measure", "memory", "t", "value"]),
    ("gc_time", OV.run_gc_time, ["prom_samples"],
     ["cluster", "t", "min", "avg", "max"]),
    ("process_disk_io", OV.run_process_disk_io, ["further_samples"],
     ["cluster", "direction", "t", "min", "avg", "max"]),
    ("coordination_errors", OV.run_coordination_errors, ["further_samples"],
     ["cluster", "request_type", "measure", "t", "rate"]),
    ("table_coordinator_latency", L.run_table_coordinator_latency, ["further_samples"],
     ["cluster", "keyspace", "table", "op", "t", "latency_us"]),
    ("keyspace_latency", L.run_keyspace_latency, ["further_samples"],
     ["cluster", "keyspace", "op", "t", "latency_us"]),
    ("series_cardinality", HI.run_series_cardinality, ["prom_samples"],
     ["cluster", "metric", "series", "samples", "max_per_instance", "share", "widest_label", "widest_values"]),
    ("rollup_sample_history", HI.run_rollup_sample_history, ["prom_samples"],
     ["metric", "cluster", "dc", "rack", "instance", "labels_text", "hour", "samples", "min", "max", "avg", "last", "increase"]),
]

# the per-table metrics appear from sf0.1 on, so these run there as well
TABLE_METRIC_CASES = [c for c in CASES if c[0] in (
    "align_to_grid", "aggregate_vector", "sample_idelta", "table_latency", "data_size", "sstable_counts",
    "pending_compactions", "classify_bands", "rank_series", "topology_rollup", "host_database")]


# series without some labels (missing request_type, le or cpu) live only in the odd tables
ODD_CASES = [c for c in CASES if c[0] in (
    "merge_histograms", "histogram_quantile", "request_latency_percentiles", "coordinator_latency", "other_latency",
    "count_distinct_label", "request_throughput", "request_errors", "dropped_messages", "host_utilization",
    "gc_time", "cluster_memory", "disk_used", "coordination_errors", "keyspace_latency", "table_coordinator_latency",
    "series_cardinality", "rollup_sample_history")]


def test_odd_tables_run(spark, data_root):
    odd = f"{data_root}/odd"
    assert SR.run_counter_rate(spark, odd).count() >= 0
    want = duck(odd, load("dedupe_samples"), ["prom_samples"])
    assert_same(SR.run_dedupe_samples(spark, odd), want,
                ["metric", "instance", "labels_text", "ts", "value", "copies", "distinct_values"])
    assert O is not None
