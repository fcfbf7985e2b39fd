-- p95 coordinator latency per cluster and request type from 300 s bucket rates merged across nodes.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE metric = 'db_client_request_latency_bucket'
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
  SELECT cluster AS level_value, coalesce(labels['request_type'], '') AS request_type, coalesce(labels['le'], '') AS le, t, sum(value) AS rate
  FROM rt GROUP BY ALL
), b AS (
  SELECT *, CASE WHEN le = '+Inf' THEN 'inf'::DOUBLE ELSE try_cast(le AS DOUBLE) END AS bound FROM m
), c AS (
  SELECT *, max(rate) OVER (PARTITION BY level_value, request_type, t ORDER BY bound ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
  FROM b WHERE bound IS NOT NULL
), c2 AS (
  SELECT *, lag(bound) OVER (PARTITION BY level_value, request_type, t ORDER BY bound) AS lo, lag(cnt) OVER (PARTITION BY level_value, request_type, t ORDER BY bound) AS clo
  FROM c
), gv AS (
  SELECT level_value, request_type, t, count(*) AS nb, bool_or(isinf(bound)) AS has_inf, max(cnt) AS total,
         max(bound) FILTER (WHERE NOT isinf(bound)) AS top
  FROM c GROUP BY ALL
), gs AS (
  SELECT gk.*, coalesce(gv.nb, 0) AS nb, coalesce(gv.has_inf, false) AS has_inf, gv.total, gv.top
  FROM (SELECT DISTINCT level_value, request_type, t FROM b) AS gk LEFT JOIN gv USING (level_value, request_type, t)
), qs AS (
  SELECT unnest([0.95]) AS q
), hit AS (
  SELECT gs.level_value, gs.request_type, gs.t, qs.q, arg_min(struct_pack(bound := c2.bound, cnt := c2.cnt, lo := c2.lo, clo := c2.clo), c2.bound) AS h
  FROM gs CROSS JOIN qs JOIN c2 ON c2.level_value = gs.level_value AND c2.request_type = gs.request_type AND c2.t = gs.t
  WHERE c2.cnt >= qs.q * gs.total
  GROUP BY ALL
)
SELECT gs.level_value, gs.request_type, gs.t, qs.q,
       CASE WHEN NOT gs.has_inf OR gs.nb < 2 OR gs.total = 0 THEN 'nan'::DOUBLE
            WHEN isinf(hit.h.bound) THEN gs.top
            ELSE coalesce(hit.h.lo, 0) + (hit.h.bound - coalesce(hit.h.lo, 0))
                 * (qs.q * gs.total - coalesce(hit.h.clo, 0)) / (hit.h.cnt - coalesce(hit.h.clo, 0)) END AS latency_us
FROM gs CROSS JOIN qs LEFT JOIN hit ON hit.level_value = gs.level_value AND hit.request_type = gs.request_type AND hit.t = gs.t AND hit.q = qs.q
