-- Rows per selected latency bucket series: read or write requests, finite bounds, known data centres.
SELECT instance, dc,
       array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text,
       count(*) AS rows
FROM prom_samples
WHERE metric = 'db_client_request_latency_bucket'
  AND regexp_full_match(coalesce(labels['request_type'], ''), 'read|write')
  AND coalesce(labels['le'], '') <> '+Inf'
  AND NOT regexp_full_match(coalesce(dc, ''), 'unknown.*')
GROUP BY metric, cluster, dc, rack, instance, labels
