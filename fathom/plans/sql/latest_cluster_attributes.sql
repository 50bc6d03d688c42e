WITH ranked AS (
  SELECT cluster_id, cluster_name, driver_node_type_id, node_type_id, num_workers,
         autoscale['min_workers'] AS autoscale_min, autoscale['max_workers'] AS autoscale_max,
         spark_version, state, host, load_dt,
         row_number() OVER (PARTITION BY cluster_id ORDER BY load_dt DESC, cluster_name DESC NULLS LAST,
             driver_node_type_id DESC NULLS LAST, node_type_id DESC NULLS LAST, num_workers DESC NULLS LAST,
             autoscale_min DESC NULLS LAST, autoscale_max DESC NULLS LAST, spark_version DESC NULLS LAST,
             state DESC NULLS LAST, host DESC NULLS LAST) AS rn
  FROM cluster_snapshots
)
SELECT cluster_id, cluster_name, driver_node_type_id, node_type_id, num_workers, autoscale_min, autoscale_max,
       spark_version, state, host, load_dt
FROM ranked WHERE rn = 1
