-- p95 range, coordinator read and coordinator scan latency per table from bucket irates summed per cluster, keyspace and table.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM further_samples
  WHERE metric IN ('db_table_range_latency_bucket', 'db_table_coordinator_read_latency_bucket', 'db_table_coordinator_scan_latency_bucket')
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), w AS (
  SELECT s.*, g.t, row_number() OVER (PARTITION BY metric, cluster, dc, rack, instance, labels_text, g.t ORDER BY s.ts DESC) AS rn
  FROM s JOIN g ON s.ts >= g.t - INTERVAL 300 SECOND AND s.ts <= g.t
), p AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, any_value(labels) AS labels, t,
         max(CASE WHEN rn = 1 THEN value END) AS lv, max(CASE WHEN rn = 2 THEN value END) AS pv,
         max(CASE WHEN rn = 1 THEN epoch_us(ts) END) AS lus, max(CASE WHEN rn = 2 THEN epoch_us(ts) END) AS pus
  FROM w WHERE rn <= 2 GROUP BY metric, cluster, dc, rack, instance, labels_text, t HAVING count(*) = 2
), ir AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, labels, t, CASE WHEN lv < pv THEN lv ELSE lv - pv END / ((lus - pus) / 1e6) AS value FROM p
), m AS (
  SELECT cluster, coalesce(labels['keyspace'], '') AS keyspace, coalesce(labels['table'], '') AS "table",
         regexp_extract(metric, 'db_table_(.*)_latency_bucket', 1) AS op,
         coalesce(labels['le'], '') AS le, t, sum(value) AS rate
  FROM ir GROUP BY ALL
), b AS (
  SELECT *, CASE WHEN le = '+Inf' THEN 'inf'::DOUBLE ELSE try_cast(le AS DOUBLE) END AS bound FROM m
), c AS (
  SELECT *, max(rate) OVER (PARTITION BY cluster, keyspace, "table", op, t ORDER BY bound ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
  FROM b WHERE bound IS NOT NULL
), c2 AS (
  SELECT *, lag(bound) OVER (PARTITION BY cluster, keyspace, "table", op, t ORDER BY bound) AS lo, lag(cnt) OVER (PARTITION BY cluster, keyspace, "table", op, t ORDER BY bound) AS clo
  FROM c
), gv AS (
  SELECT cluster, keyspace, "table", op, t, count(*) AS nb, bool_or(isinf(bound)) AS has_inf, max(cnt) AS total,
         max(bound) FILTER (WHERE NOT isinf(bound)) AS top
  FROM c GROUP BY ALL
), gs AS (
  SELECT gk.*, coalesce(gv.nb, 0) AS nb, coalesce(gv.has_inf, false) AS has_inf, gv.total, gv.top
  FROM (SELECT DISTINCT cluster, keyspace, "table", op, t FROM b) AS gk LEFT JOIN gv USING (cluster, keyspace, "table", op, t)
), qs AS (
  SELECT unnest([0.95]) AS q
), hit AS (
  SELECT gs.cluster, gs.keyspace, gs."table", gs.op, gs.t, qs.q, arg_min(struct_pack(bound := c2.bound, cnt := c2.cnt, lo := c2.lo, clo := c2.clo), c2.bound) AS h
  FROM gs CROSS JOIN qs JOIN c2 ON c2.cluster = gs.cluster AND c2.keyspace = gs.keyspace AND c2."table" = gs."table" AND c2.op = gs.op AND c2.t = gs.t
  WHERE c2.cnt >= qs.q * gs.total
  GROUP BY ALL
)
SELECT gs.cluster, gs.keyspace, gs."table", gs.op, gs.t, qs.q,
       CASE WHEN NOT gs.has_inf OR gs.nb < 2 OR gs.total = 0 THEN 'nan'::DOUBLE
            WHEN isinf(hit.h.bound) THEN gs.top
            ELSE coalesce(hit.h.lo, 0) + (hit.h.bound - coalesce(hit.h.lo, 0))
                 * (qs.q * gs.total - coalesce(hit.h.clo, 0)) / (hit.h.cnt - coalesce(hit.h.clo, 0)) END AS latency_us
FROM gs CROSS JOIN qs LEFT JOIN hit ON hit.cluster = gs.cluster AND hit.keyspace = gs.keyspace AND hit."table" = gs."table" AND hit.op = gs.op AND hit.t = gs.t AND hit.q = qs.q
