-- Pearson correlation of every series' rate or level with the p99 read latency of its cluster.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value,
         ((suffix(metric, '_total') OR suffix(metric, '_bucket') OR metric = 'db_compaction_completed_tasks')
        AND metric NOT IN ('db_storage_total_hints_in_progress_total', 'db_table_pending_flushes_total')) AS counter
  FROM (SELECT metric, cluster, dc, rack, instance, labels, ts, value FROM prom_samples
        UNION ALL SELECT metric, cluster, dc, rack, instance, labels, ts, value FROM further_samples)
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), w AS (
  SELECT s.*, g.t, epoch_us(s.ts) AS us, epoch_us(g.t) AS tus,
         lag(value) OVER (PARTITION BY metric, cluster, dc, rack, instance, labels_text, g.t ORDER BY s.ts) AS pv
  FROM (SELECT * FROM s WHERE counter) AS s JOIN g ON s.ts >= g.t - INTERVAL 300 SECOND AND s.ts <= g.t
), a AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, any_value(labels) AS labels, t, any_value(tus) AS tus, count(*) AS n,
         arg_min(value, us) AS fv, arg_max(value, us) AS lv, min(us) AS fus, max(us) AS lus,
         sum(CASE WHEN value < pv THEN pv ELSE 0 END) AS resets
  FROM w GROUP BY metric, cluster, dc, rack, instance, labels_text, t HAVING count(*) >= 2
), re AS (
  SELECT *, lv - fv + resets AS inc, (lus - fus) / 1e6 AS span, (lus - fus) / 1e6 / (n - 1) AS gap,
         (fus - (tus - 300000000)) / 1e6 AS to_start, (tus - lus) / 1e6 AS to_end
  FROM a
), rx AS (
  SELECT *, CASE WHEN inc > 0 AND fv >= 0 AND span * fv / inc < to_start THEN span * fv / inc ELSE to_start END AS ds
  FROM re
), rt AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, labels, t,
         inc * (span + CASE WHEN ds < gap * 1.1 THEN ds ELSE gap / 2 END
                     + CASE WHEN to_end < gap * 1.1 THEN to_end ELSE gap / 2 END) / span / 300 AS value
  FROM rx
), m AS (
  SELECT cluster, t, CASE WHEN labels['le'] = '+Inf' THEN 'inf'::DOUBLE ELSE try_cast(labels['le'] AS DOUBLE) END AS bound,
         sum(value) AS rate
  FROM rt WHERE metric = 'db_client_request_latency_bucket' AND labels['request_type'] = 'read' GROUP BY ALL
), c AS (
  SELECT * REPLACE (max(rate) OVER (PARTITION BY cluster, t ORDER BY bound) AS rate) FROM m WHERE bound IS NOT NULL
), c2 AS (
  SELECT *, coalesce(lag(bound) OVER w, 0) AS lo, coalesce(lag(rate) OVER w, 0) AS clo, max(rate) OVER (PARTITION BY cluster, t) AS total
  FROM c WINDOW w AS (PARTITION BY cluster, t ORDER BY bound)
), latency AS (
  SELECT cluster, t, arg_min(CASE WHEN isinf(bound) THEN lo ELSE lo + (bound - lo) * (0.99 * total - clo) / (rate - clo) END, bound)
                     FILTER (WHERE rate >= 0.99 * total) AS us
  FROM c2 GROUP BY ALL HAVING max(bound) = 'inf'::DOUBLE AND count(*) >= 2 AND max(total) > 0
), levels AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, g.t, arg_max(value, s.ts) AS value
  FROM s JOIN g ON s.ts > g.t - INTERVAL 300 SECOND AND s.ts <= g.t WHERE NOT counter GROUP BY ALL
), moves AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, t, value FROM rt UNION ALL SELECT * FROM levels
), both_sides AS (
  SELECT moves.*, us FROM moves JOIN latency USING (cluster, t) WHERE isfinite(value) AND isfinite(us)
)
SELECT cluster, dc, rack, instance, metric, labels_text, count(*) AS steps, corr(value, us) AS correlation
FROM both_sides GROUP BY ALL
HAVING count(*) >= 10 AND max(value) - min(value) > 1e-12 * greatest(abs(max(value)), abs(min(value)))
   AND max(us) - min(us) > 1e-12 * max(us)
