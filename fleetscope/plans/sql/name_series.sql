-- Display name '<cluster> <request_type> p<le>' of every latency bucket series.
SELECT DISTINCT instance, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text,
       cluster || ' ' || coalesce(labels['request_type'], '') || ' p' || coalesce(labels['le'], '') AS name
FROM prom_samples WHERE metric = 'db_client_request_latency_bucket'
