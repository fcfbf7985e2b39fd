-- Snapshot rows on every 10th tick of their host, repeats kept once.
SELECT DISTINCT host, tick, name, ts FROM metric_snapshots WHERE tick % 10 = 0
