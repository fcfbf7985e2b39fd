-- Per-second slope of the last two samples in [t - 300 s, t] of every counter series; a drop counts as a reset.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance,
         array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text,
         ts, min(value) AS value
  FROM prom_samples
  WHERE suffix(metric, '_total') OR suffix(metric, '_bucket')
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), w AS (
  SELECT s.*, g.t,
         row_number() OVER (PARTITION BY metric, cluster, dc, rack, instance, labels_text, g.t ORDER BY s.ts DESC) AS rn
  FROM s JOIN g ON s.ts >= g.t - INTERVAL 300 SECOND AND s.ts <= g.t
), p AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, t,
         max(CASE WHEN rn = 1 THEN value END) AS lv, max(CASE WHEN rn = 2 THEN value END) AS pv,
         max(CASE WHEN rn = 1 THEN epoch_us(ts) END) AS lus, max(CASE WHEN rn = 2 THEN epoch_us(ts) END) AS pus
  FROM w WHERE rn <= 2
  GROUP BY ALL HAVING count(*) = 2
)
SELECT metric, instance, labels_text, t,
       CASE WHEN lv < pv THEN lv ELSE lv - pv END / ((lus - pus) / 1e6) AS irate
FROM p
