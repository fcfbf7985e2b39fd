-- Earliest sample of every series in each epoch-aligned 300 s window; ties keep the smallest value, NaN last.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance,
         array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text,
         ts, value, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start
  FROM prom_samples
), r AS (
  SELECT *, row_number() OVER (PARTITION BY metric, cluster, dc, rack, instance, labels_text, window_start
                               ORDER BY ts, value) AS rn
  FROM s
)
SELECT metric, instance, labels_text, window_start, ts, value FROM r WHERE rn = 1
