-- Value 1 at every step where no completed-task series has a 300 s rate.
WITH s AS (
  SELECT metric, cluster, dc, rack, instance, labels, array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS labels_text, ts, min(value) AS value
  FROM prom_samples WHERE metric = 'db_thread_pools_completed_tasks_total'
  GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 10:05:00+00', TIMESTAMPTZ '2026-02-02 12:00:00+00',
                                INTERVAL 60 SECOND)) AS t
), w AS (
  SELECT s.*, g.t, epoch_us(s.ts) AS us, epoch_us(g.t) AS tus,
         lag(value) OVER (PARTITION BY metric, cluster, dc, rack, instance, labels_text, g.t ORDER BY s.ts) AS pv
  FROM s JOIN g ON s.ts >= g.t - INTERVAL 300 SECOND AND s.ts <= g.t
), a AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, any_value(labels) AS labels, t, any_value(tus) AS tus, count(*) AS n,
         arg_min(value, us) AS fv, arg_max(value, us) AS lv, min(us) AS fus, max(us) AS lus,
         sum(CASE WHEN value < pv THEN pv ELSE 0 END) AS resets
  FROM w GROUP BY metric, cluster, dc, rack, instance, labels_text, t HAVING count(*) >= 2
), re AS (
  SELECT *, lv - fv + resets AS inc, (lus - fus) / 1e6 AS span, (lus - fus) / 1e6 / (n - 1) AS gap,
         (fus - (tus - 300000000)) / 1e6 AS to_start, (tus - lus) / 1e6 AS to_end
  FROM a
), rx AS (
  SELECT *, CASE WHEN inc > 0 AND fv >= 0 AND span * fv / inc < to_start THEN span * fv / inc ELSE to_start END AS ds
  FROM re
), rt AS (
  SELECT metric, cluster, dc, rack, instance, labels_text, labels, t,
         inc * (span + CASE WHEN ds < gap * 1.1 THEN ds ELSE gap / 2 END
                     + CASE WHEN to_end < gap * 1.1 THEN to_end ELSE gap / 2 END) / span / 300 AS value
  FROM rx
)
SELECT g.t, 1.0 AS value FROM g WHERE g.t NOT IN (SELECT t FROM rt)
