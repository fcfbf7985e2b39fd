-- Aligned JVM memory used divided by its limit, matched on every label and step.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE metric IN ('db_jvm_memory_used', 'db_jvm_memory_max')
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), a AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, any_value(labels) AS labels, g.t AS t, arg_max(value, ts) AS value
  FROM s JOIN g ON s.ts > g.t - INTERVAL 300 SECOND AND s.ts <= g.t
  GROUP BY metric, cluster, dc, rack, instance, labels_text, g.t
), l AS (
  SELECT * FROM a WHERE metric = 'db_jvm_memory_used'
), r AS (
  SELECT * FROM a WHERE metric = 'db_jvm_memory_max'
)
SELECT l.instance, l.labels_text, l.t, CASE WHEN r.value <> 0 THEN l.value / r.value WHEN isnan(l.value) OR l.value = 0 THEN 'nan'::DOUBLE
            WHEN l.value > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END AS value
FROM l JOIN r ON l.cluster = r.cluster AND l.dc = r.dc AND l.rack = r.rack AND l.instance = r.instance
     AND l.labels_text = r.labels_text AND l.t = r.t
