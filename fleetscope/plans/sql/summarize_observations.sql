-- Timer snapshots per host, name and 30 s window from deduplicated request events.
WITH e AS (
  SELECT * FROM request_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), w AS (
  SELECT host, name, to_timestamp(floor(epoch_us(ts) / 30000000) * 30) AS window_start, duration_ns FROM e
), per AS (
  SELECT host, name, window_start, count(*) AS n,
         min(duration_ns / 1000.0) AS min, max(duration_ns / 1000.0) AS max, avg(duration_ns / 1000.0) AS mean,
         count(*) FILTER (WHERE duration_ns <= 35000) AS le35
  FROM w GROUP BY ALL
), ranked AS (
  SELECT host, name, window_start, duration_ns / 1000.0 AS d,
         row_number() OVER (PARTITION BY host, name, window_start ORDER BY duration_ns) AS r,
         count(*) OVER (PARTITION BY host, name, window_start) AS k
  FROM w WHERE duration_ns IS NOT NULL
), pct AS (
  SELECT host, name, window_start, min(d) FILTER (WHERE r >= 0.5 * k) AS p50, min(d) FILTER (WHERE r >= 0.99 * k) AS p99
  FROM ranked GROUP BY ALL
)
SELECT per.host, per.name, per.window_start, per.n,
       sum(per.n) OVER (PARTITION BY per.host, per.name ORDER BY per.window_start) AS count,
       per.min, per.max, per.mean, pct.p50, pct.p99,
       sum(per.le35) OVER (PARTITION BY per.host, per.name ORDER BY per.window_start) AS b35,
       sum(per.n) OVER (PARTITION BY per.host, per.name ORDER BY per.window_start) AS binf
FROM per LEFT JOIN pct USING (host, name, window_start)
