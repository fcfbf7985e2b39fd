-- Latest sample in (t - 300 s, t] of each live SSTable count series at every grid step.
WITH s AS (
  SELECT cluster, dc, rack, instance,
         array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text,
         ts, min(value) AS value
  FROM prom_samples WHERE metric = 'db_table_live_ss_table_count'
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
)
SELECT instance, labels_text, t, arg_max(value, ts) AS value
FROM s JOIN g ON s.ts > g.t - INTERVAL 300 SECOND AND s.ts <= g.t
GROUP BY cluster, dc, rack, instance, labels_text, t
