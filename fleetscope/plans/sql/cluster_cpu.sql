-- Band across instances of the CPU busy share, 1 - idle rate / all-mode rate, per cluster.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE metric = 'collectd_cpu_total'
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), ip AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:04:30+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 30 SECOND)) AS p
), pts AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, any_value(labels) AS labels, ip.p AS ts, arg_max(value, s.ts) AS value
  FROM s JOIN ip ON s.ts > ip.p - INTERVAL 300 SECOND AND s.ts <= ip.p
  GROUP BY metric, cluster, dc, rack, instance, labels_text, ip.p
), w AS (
  SELECT pts.*, g.t, epoch_us(pts.ts) AS us, epoch_us(g.t) AS tus,
         lag(value) OVER (PARTITION BY metric, cluster, dc, rack, instance, labels_text, g.t ORDER BY pts.ts) AS pv
  FROM pts JOIN g ON pts.ts > g.t - INTERVAL 60 SECOND AND pts.ts <= g.t
), a AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, any_value(labels) AS labels, t, any_value(tus) AS tus, count(*) AS n,
         arg_min(value, us) AS fv, arg_max(value, us) AS lv, min(us) AS fus, max(us) AS lus,
         sum(CASE WHEN value < pv THEN pv ELSE 0 END) AS resets
  FROM w GROUP BY metric, cluster, dc, rack, instance, labels_text, t
  HAVING count(*) >= 2
), r AS (
  SELECT *, lv - fv + resets AS inc, (lus - fus) / 1e6 AS span, (lus - fus) / 1e6 / (n - 1) AS gap,
         (fus - (tus - 60000000)) / 1e6 AS to_start, (tus - lus) / 1e6 AS to_end
  FROM a
), x AS (
  SELECT *, CASE WHEN inc > 0 AND fv >= 0 AND span * fv / inc < to_start THEN span * fv / inc
                 ELSE to_start END AS ds
  FROM r
), sr AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, labels, t,
         inc * (span + CASE WHEN ds < gap * 1.1 THEN ds ELSE gap / 2 END
                     + CASE WHEN to_end < gap * 1.1 THEN to_end ELSE gap / 2 END) / span / 60 AS value
  FROM x
), per AS (
  SELECT cluster, instance, t, sum(value) FILTER (WHERE coalesce(labels['type'], '') = 'idle') AS idle, sum(value) AS total
  FROM sr GROUP BY cluster, instance, t
)
SELECT cluster, t, coalesce(min(1 - idle / total) FILTER (WHERE NOT isnan(1 - idle / total)), 'nan'::DOUBLE) AS min, coalesce(avg(1 - idle / total) FILTER (WHERE NOT isnan(1 - idle / total)), 'nan'::DOUBLE) AS avg, coalesce(max(1 - idle / total) FILTER (WHERE NOT isnan(1 - idle / total)), 'nan'::DOUBLE) AS max
FROM per WHERE idle IS NOT NULL AND total IS NOT NULL GROUP BY cluster, t
