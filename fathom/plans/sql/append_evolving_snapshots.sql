SELECT cluster_id, cluster_name, driver_node_type_id, node_type_id, num_workers, autoscale, spark_version, state, creator_user_name,
       CASE WHEN load_dt < TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN NULL ELSE custom_tags END AS custom_tags,
       CASE WHEN load_dt < TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN NULL ELSE executors END AS executors,
       host, load_dt
FROM cluster_snapshots
