-- Pending-compaction series count per cluster and step, with a label-less 0 at steps without any.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE metric = 'db_table_pending_compactions'
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), a AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, any_value(labels) AS labels, g.t AS t, arg_max(value, ts) AS value
  FROM s JOIN g ON s.ts > g.t - INTERVAL 300 SECOND AND s.ts <= g.t
  GROUP BY metric, cluster, dc, rack, instance, labels_text, g.t
), c AS (
  SELECT cluster, t, CAST(count(*) AS DOUBLE) AS value FROM a GROUP BY cluster, t
)
SELECT cluster, t, value FROM c
UNION ALL
SELECT NULL AS cluster, g.t, 0.0 AS value FROM g WHERE g.t NOT IN (SELECT t FROM c)
