-- Share of CPU time by mode per instance from 120 s irates summed over cores.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE metric = 'collectd_cpu_total'
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), w AS (
  SELECT s.*, g.t, row_number() OVER (PARTITION BY metric, cluster, dc, rack, instance, labels_text, g.t ORDER BY s.ts DESC) AS rn
  FROM s JOIN g ON s.ts >= g.t - INTERVAL 120 SECOND AND s.ts <= g.t
), p AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, any_value(labels) AS labels, t,
         max(CASE WHEN rn = 1 THEN value END) AS lv, max(CASE WHEN rn = 2 THEN value END) AS pv,
         max(CASE WHEN rn = 1 THEN epoch_us(ts) END) AS lus, max(CASE WHEN rn = 2 THEN epoch_us(ts) END) AS pus
  FROM w WHERE rn <= 2 GROUP BY metric, cluster, dc, rack, instance, labels_text, t HAVING count(*) = 2
), ir AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, labels, t, CASE WHEN lv < pv THEN lv ELSE lv - pv END / ((lus - pus) / 1e6) AS value FROM p
), m AS (
  SELECT instance, CASE WHEN coalesce(labels['type'], '') IN ('system', 'user', 'wait', 'softirq', 'idle') THEN coalesce(labels['type'], '')
                        ELSE 'other' END AS mode, t, sum(value) AS v
  FROM ir GROUP BY ALL
), x AS (
  SELECT *, sum(v) OVER (PARTITION BY instance, t) AS total FROM m
)
SELECT instance, mode, t, CASE WHEN total <> 0 THEN 100 * v / total WHEN isnan(100 * v) OR 100 * v = 0 THEN 'nan'::DOUBLE
            WHEN 100 * v > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END AS share FROM x
