-- Per instance and step: summed SSTables, pending compactions, clients (with bands) and heap used.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE metric IN ('db_table_live_ss_table_count', 'db_table_pending_compactions', 'db_client_connected_native_clients') OR (metric = 'db_jvm_memory_used' AND coalesce(labels['memory_type'], '') = 'heap')
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), a AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, any_value(labels) AS labels, g.t AS t, arg_max(value, ts) AS value
  FROM s JOIN g ON s.ts > g.t - INTERVAL 300 SECOND AND s.ts <= g.t
  GROUP BY metric, cluster, dc, rack, instance, labels_text, g.t
), v AS (
  SELECT instance, CASE metric WHEN 'db_table_live_ss_table_count' THEN 'sstables'
                               WHEN 'db_table_pending_compactions' THEN 'pending'
                               WHEN 'db_client_connected_native_clients' THEN 'clients' ELSE 'heap_used' END AS measure,
         t, sum(value) AS value
  FROM a GROUP BY ALL
)
SELECT instance, measure, t, value,
       CASE measure WHEN 'sstables' THEN CASE WHEN value IS NULL OR isnan(value) THEN 'unknown' WHEN value >= 500000 THEN 'critical'
            WHEN value >= 100000 THEN 'warning' ELSE 'ok' END
                    WHEN 'pending' THEN CASE WHEN value IS NULL OR isnan(value) THEN 'unknown' WHEN value >= 50 THEN 'critical'
            WHEN value >= 10 THEN 'warning' ELSE 'ok' END
                    WHEN 'clients' THEN CASE WHEN value IS NULL OR isnan(value) THEN 'unknown' WHEN value >= 1000 THEN 'critical'
            WHEN value >= 100 THEN 'warning' ELSE 'ok' END END AS band
FROM v
