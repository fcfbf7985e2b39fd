-- Series, samples and the label with the most distinct values, per cluster and metric.
WITH s AS (
  SELECT cluster, metric, dc, rack, instance, list_sort(map_entries(labels)) AS l, count(*) AS n FROM prom_samples GROUP BY ALL
), i AS (
  SELECT cluster, metric, instance, count(*) AS c, sum(n) AS n FROM s GROUP BY ALL
), m AS (
  SELECT cluster, metric, sum(c)::BIGINT AS series, sum(n)::BIGINT AS samples, max(c) AS max_per_instance FROM i GROUP BY ALL
), e AS (
  SELECT cluster, metric, unnest(l) AS e FROM s
), v AS (
  SELECT cluster, metric, e.key AS k, count(DISTINCT e.value) AS n FROM e WHERE e.value <> '' GROUP BY ALL
), b AS (
  SELECT *, row_number() OVER (PARTITION BY cluster, metric ORDER BY n DESC, k) AS rn FROM v
)
SELECT m.cluster, m.metric, series, samples, max_per_instance, series / sum(series) OVER (PARTITION BY m.cluster) AS share,
       b.k AS widest_label, coalesce(b.n, 0) AS widest_values
FROM m LEFT JOIN b ON b.cluster = m.cluster AND b.metric = m.metric AND b.rn = 1
