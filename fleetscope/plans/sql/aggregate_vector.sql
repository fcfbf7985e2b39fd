-- Sum, min, max, average and count of aligned pending-compaction series per cluster and step.
WITH s AS (
  SELECT cluster, dc, rack, instance, labels, ts, min(value) AS value
  FROM prom_samples WHERE metric = 'db_table_pending_compactions'
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), a AS (
  SELECT cluster, dc, rack, instance, labels, t, arg_max(value, ts) AS value
  FROM s JOIN g ON s.ts > g.t - INTERVAL 300 SECOND AND s.ts <= g.t
  GROUP BY ALL
)
SELECT cluster, t, sum(value) AS sum,
       min(value) FILTER (WHERE NOT isnan(value)) AS min, max(value) FILTER (WHERE NOT isnan(value)) AS max,
       avg(value) AS avg, count(*) AS count
FROM a GROUP BY cluster, t
