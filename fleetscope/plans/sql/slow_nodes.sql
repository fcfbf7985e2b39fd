-- p99 of every node's bucket rates, summed over the grid, beside that of all other nodes of its cluster.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM further_samples WHERE metric IN ('db_keyspace_read_latency_bucket', 'db_keyspace_write_latency_bucket')
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), w AS (
  SELECT s.*, g.t, epoch_us(s.ts) AS us, epoch_us(g.t) AS tus,
         lag(value) OVER (PARTITION BY metric, cluster, dc, rack, instance, labels_text, g.t ORDER BY s.ts) AS pv
  FROM s JOIN g ON s.ts >= g.t - INTERVAL 300 SECOND AND s.ts <= g.t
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
  SELECT cluster, dc, rack, instance, regexp_extract(metric, 'db_keyspace_(.*)_latency_bucket', 1) AS op,
         CASE WHEN labels['le'] = '+Inf' THEN 'inf'::DOUBLE ELSE try_cast(labels['le'] AS DOUBLE) END AS bound, sum(value) AS rate
  FROM rt GROUP BY ALL
), n AS (
  SELECT DISTINCT cluster, dc, rack, instance, op FROM m
), b AS (
  SELECT 'node' AS side, * FROM m
  UNION ALL
  SELECT 'others', n.cluster, n.dc, n.rack, n.instance, n.op, m.bound, sum(m.rate)
  FROM n JOIN m ON m.cluster = n.cluster AND m.op = n.op AND (m.dc, m.rack, m.instance) <> (n.dc, n.rack, n.instance)
  GROUP BY ALL
), c AS (
  SELECT * REPLACE (max(rate) OVER (PARTITION BY side, cluster, dc, rack, instance, op ORDER BY bound) AS rate)
  FROM b
), c2 AS (
  SELECT *, coalesce(lag(bound) OVER w, 0) AS lo, coalesce(lag(rate) OVER w, 0) AS clo,
         max(rate) FILTER (WHERE bound IS NOT NULL) OVER (PARTITION BY side, cluster, dc, rack, instance, op) AS total
  FROM c WINDOW w AS (PARTITION BY side, cluster, dc, rack, instance, op ORDER BY bound)
), q AS (
  SELECT side, cluster, dc, rack, instance, op,
         CASE WHEN coalesce(max(bound), 0) < 'inf'::DOUBLE OR count(bound) < 2 OR max(total) = 0 THEN 'nan'::DOUBLE
              ELSE arg_min(CASE WHEN isinf(bound) THEN lo ELSE lo + (bound - lo) * (0.99 * total - clo) / (rate - clo) END, bound)
                   FILTER (WHERE rate >= 0.99 * total) END AS us
  FROM c2 GROUP BY ALL
)
SELECT n.*, a.us AS node_us, o.us AS others_us, a.us / o.us AS ratio
FROM n LEFT JOIN q AS a ON a.side = 'node' AND (a.cluster, a.dc, a.rack, a.instance, a.op) = (n.cluster, n.dc, n.rack, n.instance, n.op)
LEFT JOIN q AS o ON o.side = 'others' AND (o.cluster, o.dc, o.rack, o.instance, o.op) = (n.cluster, n.dc, n.rack, n.instance, n.op)
