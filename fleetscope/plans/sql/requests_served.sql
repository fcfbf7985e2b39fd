-- Request irate over 300 s by cluster and request type, and aligned connected clients by cluster.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE metric IN ('db_client_request_latency_total', 'db_client_connected_native_clients')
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
), a AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, any_value(labels) AS labels, g.t AS t, arg_max(value, ts) AS value
  FROM s JOIN g ON s.ts > g.t - INTERVAL 300 SECOND AND s.ts <= g.t
  GROUP BY metric, cluster, dc, rack, instance, labels_text, g.t
)
SELECT cluster AS level_value, 'requests' AS measure, coalesce(labels['request_type'], '') AS request_type, t, sum(value) AS value
FROM ir WHERE metric = 'db_client_request_latency_total' GROUP BY ALL
UNION ALL
SELECT cluster AS level_value, 'clients' AS measure, NULL AS request_type, t, sum(value) AS value
FROM a WHERE metric = 'db_client_connected_native_clients' GROUP BY ALL
