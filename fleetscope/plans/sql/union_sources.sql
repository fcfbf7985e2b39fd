-- Rows per metric name and kind over metric snapshots plus one counter row per request event.
WITH u AS (
  SELECT name, kind FROM metric_snapshots
  UNION ALL
  SELECT name, 'counter' AS kind FROM request_events
)
SELECT name, kind, count(*) AS rows FROM u GROUP BY name, kind
