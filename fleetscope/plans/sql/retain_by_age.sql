-- Per metric, samples kept and dropped by a 365-day retention ending 2026-02-02 12:00 UTC.
SELECT metric, count(*) FILTER (WHERE ts > TIMESTAMPTZ '2026-02-02 12:00:00+00' - INTERVAL 365 DAY) AS kept,
       count(*) FILTER (WHERE NOT (ts > TIMESTAMPTZ '2026-02-02 12:00:00+00' - INTERVAL 365 DAY)) AS dropped
FROM prom_samples GROUP BY metric
