-- Instances reporting, with native-protocol activity and with gossip activity per cluster, dc and step.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE true
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), rep AS (
  SELECT DISTINCT cluster, dc, instance, g.t FROM s JOIN g ON s.ts > g.t - INTERVAL 300 SECOND AND s.ts <= g.t
), chg AS (
  WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE metric = 'db_thread_pools_completed_tasks_total' AND coalesce(labels['pool_name'], '') IN ('gossip_stage', 'native_transport_requests')
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), ip AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:03:30+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 30 SECOND)) AS p
), pts AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, any_value(labels) AS labels, ip.p AS ts, arg_max(value, s.ts) AS value
  FROM s JOIN ip ON s.ts > ip.p - INTERVAL 300 SECOND AND s.ts <= ip.p
  GROUP BY metric, cluster, dc, rack, instance, labels_text, ip.p
), w AS (
  SELECT pts.*, g.t, lag(value) OVER (PARTITION BY metric, cluster, dc, rack, instance, labels_text, g.t ORDER BY pts.ts) AS pv
  FROM pts JOIN g ON pts.ts > g.t - INTERVAL 120 SECOND AND pts.ts <= g.t
), sc AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, any_value(labels) AS labels, t,
         count(*) FILTER (WHERE pv IS NOT NULL AND value IS DISTINCT FROM pv) AS value
  FROM w GROUP BY metric, cluster, dc, rack, instance, labels_text, t
)
  SELECT cluster, dc, instance, t, coalesce(labels['pool_name'], '') AS pool, max(value) AS v FROM sc GROUP BY ALL
)
SELECT rep.cluster, rep.dc, rep.t, count(DISTINCT rep.instance) AS reporting,
       count(DISTINCT rep.instance) FILTER (WHERE nat.v > 0) AS native,
       count(DISTINCT rep.instance) FILTER (WHERE gos.v > 0) AS gossip
FROM rep
LEFT JOIN chg nat ON nat.pool = 'native_transport_requests' AND nat.cluster = rep.cluster AND nat.dc = rep.dc
     AND nat.instance = rep.instance AND nat.t = rep.t
LEFT JOIN chg gos ON gos.pool = 'gossip_stage' AND gos.cluster = rep.cluster AND gos.dc = rep.dc
     AND gos.instance = rep.instance AND gos.t = rep.t
GROUP BY rep.cluster, rep.dc, rep.t
