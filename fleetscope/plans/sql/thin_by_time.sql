-- Snapshot rows at every 10th snapshot time of their host, repeats kept once.
SELECT DISTINCT host, name, ts
FROM (SELECT host, name, ts, dense_rank() OVER (PARTITION BY host ORDER BY ts NULLS LAST) AS number FROM metric_snapshots)
WHERE (number - 1) % 10 = 0
