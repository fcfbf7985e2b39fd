-- Topology of every snapshot host from the node inventory, with defaults for unknown hosts and fields.
WITH n AS (
  SELECT host, any_value(cluster) AS cluster, any_value(dc) AS dc, any_value(rack) AS rack FROM fleet_nodes GROUP BY host
), h AS (
  SELECT host, count(*) AS rows FROM metric_snapshots GROUP BY host
)
SELECT h.host, coalesce(n.cluster, '') AS cluster, coalesce(n.dc, 'unknown_dc') AS dc,
       coalesce(n.rack, 'unknown_rack') AS rack, h.rows
FROM h LEFT JOIN n ON n.host = h.host
