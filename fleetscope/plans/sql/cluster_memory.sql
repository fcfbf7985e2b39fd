-- Smallest node memory total and largest node amount of each memory kind, per cluster and step.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE metric = 'collectd_memory'
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), a AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, any_value(labels) AS labels, g.t AS t, arg_max(value, ts) AS value
  FROM s JOIN g ON s.ts > g.t - INTERVAL 300 SECOND AND s.ts <= g.t
  GROUP BY metric, cluster, dc, rack, instance, labels_text, g.t
), k AS (
  SELECT cluster, dc, rack, instance, coalesce(labels['memory'], '') AS memory, t, sum(value) AS v FROM a GROUP BY ALL
), n AS (
  SELECT cluster, dc, rack, instance, t, sum(v) AS v FROM k GROUP BY ALL
)
SELECT cluster, 'max_kind' AS measure, memory, t, max(v) AS value FROM k WHERE NOT isnan(v) GROUP BY ALL
UNION ALL
SELECT cluster, 'min_total', NULL, t, min(v) FROM n WHERE NOT isnan(v) GROUP BY ALL
