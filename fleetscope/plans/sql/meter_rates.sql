-- Mean and exponentially weighted rates at 12:00 of deduplicated request events.
WITH e AS (
  SELECT event_id, arg_min(host, received_at) AS host, arg_min(name, received_at) AS name,
         arg_min(ts, received_at) AS ts
  FROM request_events GROUP BY event_id
), a AS (
  SELECT host, name, ts, (epoch_us(TIMESTAMPTZ '2026-02-02 12:00:00+00') - epoch_us(ts)) / 1e6 AS age
  FROM e WHERE ts <= TIMESTAMPTZ '2026-02-02 12:00:00+00'
)
SELECT host, name, count(*) / max(age) AS mean,
       sum(exp(-age / 60) / 60) AS m1, sum(exp(-age / 300) / 300) AS m5, sum(exp(-age / 900) / 900) AS m15
FROM a GROUP BY host, name
