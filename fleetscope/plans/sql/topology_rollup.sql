-- Live disk space at 12:00 summed by cluster, by dc, by rack and by instance.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE metric = 'db_table_live_disk_space_used_total'
  GROUP BY ALL
), g AS (SELECT TIMESTAMPTZ '2026-02-02 12:00:00+00' AS t), a AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, any_value(labels) AS labels, g.t AS t, arg_max(value, ts) AS value
  FROM s JOIN g ON s.ts > g.t - INTERVAL 300 SECOND AND s.ts <= g.t
  GROUP BY metric, cluster, dc, rack, instance, labels_text, g.t
)
SELECT 'cluster' AS level, cluster AS value, sum(value) AS sum FROM a GROUP BY cluster
UNION ALL SELECT 'dc', dc, sum(value) FROM a GROUP BY dc
UNION ALL SELECT 'rack', rack, sum(value) FROM a GROUP BY rack
UNION ALL SELECT 'instance', instance, sum(value) FROM a GROUP BY instance
