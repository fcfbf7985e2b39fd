-- Severity band of each instance's summed current pending compactions: ok, warning from 10, critical from 50.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE metric = 'db_table_pending_compactions'
  GROUP BY ALL
), cur AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, arg_max(value, ts) AS value FROM s GROUP BY metric, cluster, dc, rack, instance, labels_text
), per AS (
  SELECT instance, sum(value) AS value FROM cur GROUP BY instance
)
SELECT instance, value,
       CASE WHEN isnan(value) THEN 'unknown' WHEN value >= 50 THEN 'critical' WHEN value >= 10 THEN 'warning' ELSE 'ok' END AS band
FROM per
