-- Top 5 live disk space series per cluster by current value, NaN last.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE metric = 'db_table_live_disk_space_used_total'
  GROUP BY ALL
), cur AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, arg_max(value, ts) AS value FROM s GROUP BY metric, cluster, dc, rack, instance, labels_text
), r AS (
  SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY isnan(value), value DESC, instance, labels_text) AS rank
  FROM cur
)
SELECT cluster, instance, labels_text, value, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 5
