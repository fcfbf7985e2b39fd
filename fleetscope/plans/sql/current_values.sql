-- Latest deduplicated sample of every series.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance,
         array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text,
         ts, min(value) AS value
  FROM prom_samples
  GROUP BY ALL
)
SELECT metric, instance, labels_text, max(ts) AS ts, arg_max(value, ts) AS value
FROM s GROUP BY metric, cluster, dc, rack, instance, labels_text
