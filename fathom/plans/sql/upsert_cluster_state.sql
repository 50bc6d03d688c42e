WITH d AS (SELECT DISTINCT ON (cluster_id, load_dt) * FROM cluster_snapshots),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY load_dt DESC) AS rn FROM d)
SELECT cluster_id, cluster_name, driver_node_type_id, node_type_id, num_workers, autoscale, spark_version, state,
       creator_user_name, custom_tags, executors, host, load_dt
FROM r WHERE rn = 1
