-- Live and total table bytes summed per cluster at each step.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE metric IN ('db_table_live_disk_space_used_total', 'db_table_total_disk_space_used_total')
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), a AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, any_value(labels) AS labels, g.t AS t, arg_max(value, ts) AS value
  FROM s JOIN g ON s.ts > g.t - INTERVAL 300 SECOND AND s.ts <= g.t
  GROUP BY metric, cluster, dc, rack, instance, labels_text, g.t
)
SELECT cluster, t, sum(value) FILTER (WHERE metric = 'db_table_live_disk_space_used_total') AS live_bytes,
       sum(value) FILTER (WHERE metric = 'db_table_total_disk_space_used_total') AS total_bytes
FROM a GROUP BY cluster, t
