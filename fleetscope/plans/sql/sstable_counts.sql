-- Largest live SSTable count per table and per cluster at each step, NaN left out.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE metric = 'db_table_live_ss_table_count'
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), a AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, any_value(labels) AS labels, g.t AS t, arg_max(value, ts) AS value
  FROM s JOIN g ON s.ts > g.t - INTERVAL 300 SECOND AND s.ts <= g.t
  GROUP BY metric, cluster, dc, rack, instance, labels_text, g.t
)
SELECT 'table' AS scope, cluster, coalesce(labels['keyspace'], '') AS keyspace, coalesce(labels['table'], '') AS "table", t,
       coalesce(max(value) FILTER (WHERE NOT isnan(value)), 'nan'::DOUBLE) AS max
FROM a GROUP BY ALL
UNION ALL
SELECT 'cluster' AS scope, cluster, NULL AS keyspace, NULL AS "table", t,
       coalesce(max(value) FILTER (WHERE NOT isnan(value)), 'nan'::DOUBLE) AS max
FROM a GROUP BY ALL
