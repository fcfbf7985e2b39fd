-- Number of neighbouring sample pairs in [t - 120 s, t] whose values differ, per completed-task series.
WITH s AS (
  SELECT cluster, dc, rack, instance,
         array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text,
         ts, min(value) AS value
  FROM prom_samples WHERE metric = 'db_thread_pools_completed_tasks_total'
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), w AS (
  SELECT s.*, g.t,
         lag(value) OVER (PARTITION BY cluster, dc, rack, instance, labels_text, g.t ORDER BY s.ts) AS pv
  FROM s JOIN g ON s.ts >= g.t - INTERVAL 120 SECOND AND s.ts <= g.t
)
SELECT instance, labels_text, t,
       count(*) FILTER (WHERE pv IS NOT NULL AND value IS DISTINCT FROM pv) AS changes
FROM w GROUP BY cluster, dc, rack, instance, labels_text, t
