-- Fullness of each instance's mounts at the last step, fullest first, with bands at 0.5 and 0.75.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE metric = 'collectd_df_df_complex' AND NOT contains(coalesce(labels['df'], ''), 'lxcfs')
  GROUP BY ALL
), g AS (
  SELECT TIMESTAMPTZ '2026-02-02 12:00:00+00' AS t
), a AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, any_value(labels) AS labels, g.t AS t, arg_max(value, ts) AS value
  FROM s JOIN g ON s.ts > g.t - INTERVAL 300 SECOND AND s.ts <= g.t
  GROUP BY metric, cluster, dc, rack, instance, labels_text, g.t
), p AS (
  SELECT instance, coalesce(labels['df'], '') AS df, sum(value) FILTER (WHERE coalesce(labels['type'], '') = 'used') AS used,
         sum(value) FILTER (WHERE coalesce(labels['type'], '') = 'reserved') AS reserved, sum(value) FILTER (WHERE coalesce(labels['type'], '') = 'free') AS free
  FROM a GROUP BY ALL
), f AS (
  SELECT instance, df, 1 - free / (used + reserved + free) AS fullness FROM p
  WHERE used IS NOT NULL AND reserved IS NOT NULL AND free IS NOT NULL
)
SELECT instance, df, fullness,
       CASE WHEN fullness >= 0.75 THEN 'critical' WHEN fullness >= 0.5 THEN 'warning' ELSE 'ok' END AS band
FROM f ORDER BY fullness DESC, instance, df
