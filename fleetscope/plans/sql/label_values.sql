-- Distinct non-empty keyspace and table labels of SSTable counts, and cluster, dc, rack and instance of all samples.
SELECT DISTINCT 'keyspace' AS label, coalesce(labels['keyspace'], '') AS value FROM prom_samples
WHERE metric = 'db_table_live_ss_table_count' AND coalesce(labels['keyspace'], '') <> ''
UNION SELECT DISTINCT 'table', coalesce(labels['table'], '') FROM prom_samples
WHERE metric = 'db_table_live_ss_table_count' AND coalesce(labels['table'], '') <> ''
UNION SELECT DISTINCT 'cluster', cluster FROM prom_samples WHERE coalesce(cluster, '') <> ''
UNION SELECT DISTINCT 'dc', dc FROM prom_samples WHERE coalesce(dc, '') <> ''
UNION SELECT DISTINCT 'rack', rack FROM prom_samples WHERE coalesce(rack, '') <> ''
UNION SELECT DISTINCT 'instance', instance FROM prom_samples WHERE coalesce(instance, '') <> ''
