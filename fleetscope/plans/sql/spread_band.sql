-- Minimum, average and maximum of aligned one-minute load across instances per cluster and step, NaN left out.
WITH s AS (
  SELECT cluster, dc, rack, instance, labels, ts, min(value) AS value
  FROM prom_samples WHERE metric = 'collectd_load_shortterm'
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), a AS (
  SELECT cluster, dc, rack, instance, labels, t, arg_max(value, ts) AS value
  FROM s JOIN g ON s.ts > g.t - INTERVAL 300 SECOND AND s.ts <= g.t
  GROUP BY ALL
)
SELECT cluster, t, min(value) AS min, avg(value) AS avg, max(value) AS max
FROM a WHERE NOT isnan(value) GROUP BY cluster, t
