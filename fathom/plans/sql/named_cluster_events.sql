WITH ranked AS (
  SELECT cluster_id, cluster_name, node_type_id,
         row_number() OVER (PARTITION BY cluster_id ORDER BY load_dt DESC NULLS LAST, cluster_name DESC NULLS LAST,
             driver_node_type_id DESC NULLS LAST, node_type_id DESC NULLS LAST) AS rn
  FROM cluster_snapshots
)
SELECT e.cluster_id, e."timestamp", e.type, e.host, r.cluster_name, r.node_type_id
FROM cluster_events e LEFT JOIN ranked r ON r.cluster_id = e.cluster_id AND r.rn = 1
