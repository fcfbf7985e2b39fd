-- Restarts and silences of over 300 s of every node, from all of its samples in order.
WITH seen AS (
  SELECT DISTINCT cluster, dc, rack, instance, ts FROM (
    SELECT cluster, dc, rack, instance, ts FROM uptime_samples
    UNION ALL SELECT cluster, dc, rack, instance, ts FROM prom_samples
    UNION ALL SELECT cluster, dc, rack, instance, ts FROM further_samples)
), pairs AS (
  SELECT *, lead(ts) OVER (PARTITION BY cluster, dc, rack, instance ORDER BY ts) AS next_ts FROM seen
), up AS (
  SELECT cluster, dc, rack, instance, ts, min(value) AS value FROM uptime_samples
  WHERE metric = 'collectd_uptime' GROUP BY ALL HAVING isfinite(min(value))
), steps AS (
  SELECT *, lag(ts) OVER w AS last_ts, lag(value) OVER w AS last_value FROM up
  WINDOW w AS (PARTITION BY cluster, dc, rack, instance ORDER BY ts)
)
SELECT cluster, dc, rack, instance, 'silence' AS kind, ts AS from_ts, next_ts AS to_ts FROM pairs
WHERE coalesce(next_ts, (SELECT max(ts) FROM seen)) - ts > INTERVAL 300 SECOND
UNION ALL
SELECT cluster, dc, rack, instance, 'restart', last_ts, ts FROM steps WHERE value < last_value
