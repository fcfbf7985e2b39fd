-- Hourly values and counter increase of every series.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE true
  GROUP BY ALL
), c AS (
  SELECT * EXCLUDE labels, lag(value) OVER (PARTITION BY metric, cluster, dc, rack, instance, labels_text ORDER BY ts) AS pv
  FROM s WHERE NOT isnan(value)
), i AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, date_trunc('hour', ts) AS hour, min(value) AS min, max(value) AS max,
         avg(value) AS avg, sum(CASE WHEN pv IS NULL THEN 0 WHEN value < pv THEN value ELSE value - pv END) AS inc
  FROM c GROUP BY ALL
), h AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, date_trunc('hour', ts) AS hour, count(*) AS samples,
         arg_max(value, ts) AS last
  FROM s GROUP BY ALL
)
SELECT h.*, i.min, i.max, i.avg,
       CASE WHEN suffix(metric, '_total') OR suffix(metric, '_bucket') THEN coalesce(inc, 0) END AS increase
FROM h LEFT JOIN i USING (metric, cluster, dc, rack, instance, labels_text, hour)
