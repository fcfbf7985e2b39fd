-- One row per series and time: smallest value, number of copies, distinct values.
SELECT metric, instance,
       array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text,
       ts, min(value) AS value, count(*) AS copies, count(DISTINCT value) AS distinct_values
FROM prom_samples
GROUP BY metric, cluster, dc, rack, instance, labels, ts
