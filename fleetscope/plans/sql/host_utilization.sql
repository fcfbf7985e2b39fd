-- Per instance and step: percent CPU busy, memory used, root disk used, and one-minute load per core.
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
), cpu AS (
  SELECT instance, t, 100 * (1 - CASE WHEN sum(value) <> 0 THEN sum(value) FILTER (WHERE coalesce(labels['type'], '') = 'idle') / sum(value) WHEN isnan(sum(value) FILTER (WHERE coalesce(labels['type'], '') = 'idle')) OR sum(value) FILTER (WHERE coalesce(labels['type'], '') = 'idle') = 0 THEN 'nan'::DOUBLE
            WHEN sum(value) FILTER (WHERE coalesce(labels['type'], '') = 'idle') > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END) AS v
  FROM ir GROUP BY instance, t
), s2 AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE metric IN ('collectd_memory', 'collectd_df_df_complex', 'collectd_cpu_total', 'collectd_load_shortterm')
  GROUP BY ALL
), al AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, any_value(labels) AS labels, g.t, arg_max(value, s.ts) AS value
  FROM s2 AS s JOIN g ON s.ts > g.t - INTERVAL 300 SECOND AND s.ts <= g.t
  GROUP BY metric, cluster, dc, rack, instance, labels_text, g.t
), mem AS (
  SELECT instance, t, sum(value) AS total, sum(value) FILTER (WHERE coalesce(labels['memory'], '') = 'free') AS free,
         sum(value) FILTER (WHERE coalesce(labels['memory'], '') = 'cached') AS cached,
         sum(value) FILTER (WHERE coalesce(labels['memory'], '') = 'buffered') AS buffered
  FROM al WHERE metric = 'collectd_memory' GROUP BY instance, t
), memp AS (
  SELECT instance, t, 100 * CASE WHEN total <> 0 THEN (total - free - cached - buffered) / total WHEN isnan((total - free - cached - buffered)) OR (total - free - cached - buffered) = 0 THEN 'nan'::DOUBLE
            WHEN (total - free - cached - buffered) > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END AS v FROM mem
), df AS (
  SELECT instance, t, sum(value) FILTER (WHERE coalesce(labels['type'], '') = 'used') AS used,
         sum(value) FILTER (WHERE coalesce(labels['type'], '') = 'free') AS free, sum(value) FILTER (WHERE coalesce(labels['type'], '') = 'reserved') AS reserved
  FROM al WHERE metric = 'collectd_df_df_complex' AND coalesce(labels['df'], '') = 'root' GROUP BY instance, t
), dfp AS (
  SELECT instance, t, 100 * CASE WHEN (used + free + reserved) <> 0 THEN used / (used + free + reserved) WHEN isnan(used) OR used = 0 THEN 'nan'::DOUBLE
            WHEN used > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END AS v FROM df
), cores AS (
  SELECT instance, t, count(DISTINCT coalesce(labels['cpu'], '')) AS n FROM al WHERE metric = 'collectd_cpu_total' GROUP BY instance, t
), load AS (
  SELECT instance, t, sum(value) AS v FROM al WHERE metric = 'collectd_load_shortterm' GROUP BY instance, t
), loadp AS (
  SELECT load.instance, load.t, CASE WHEN cores.n <> 0 THEN load.v / cores.n WHEN isnan(load.v) OR load.v = 0 THEN 'nan'::DOUBLE
            WHEN load.v > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END AS v
  FROM load LEFT JOIN cores USING (instance, t)
), parts AS (
  SELECT instance, t, 'cpu_busy' AS part, v FROM cpu UNION ALL
  SELECT instance, t, 'mem_used', v FROM memp UNION ALL
  SELECT instance, t, 'root_used', v FROM dfp UNION ALL
  SELECT instance, t, 'load1', v FROM loadp
)
SELECT instance, t, max(v) FILTER (WHERE part = 'cpu_busy') AS cpu_busy, max(v) FILTER (WHERE part = 'mem_used') AS mem_used,
       max(v) FILTER (WHERE part = 'root_used') AS root_used, max(v) FILTER (WHERE part = 'load1') AS load1
FROM parts GROUP BY instance, t
