-- Completed-task value changes over 120 s compared with 0, as a filter outcome and a 0/1 flag.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE metric = 'db_thread_pools_completed_tasks_total'
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), w AS (
  SELECT s.*, g.t, lag(value) OVER (PARTITION BY metric, cluster, dc, rack, instance, labels_text, g.t ORDER BY s.ts) AS pv
  FROM s JOIN g ON s.ts >= g.t - INTERVAL 120 SECOND AND s.ts <= g.t
), c AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, t, CAST(count(*) FILTER (WHERE pv IS NOT NULL AND value IS DISTINCT FROM pv) AS DOUBLE) AS value
  FROM w GROUP BY metric, cluster, dc, rack, instance, labels_text, t
)
SELECT instance, labels_text, t, coalesce(NOT isnan(value) AND value > 0, false) AS kept,
       CASE WHEN NOT isnan(value) AND value > 0 THEN 1.0 ELSE 0.0 END AS flag
FROM c
