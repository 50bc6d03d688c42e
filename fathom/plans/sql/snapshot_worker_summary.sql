SELECT node_type_id, count(num_workers) AS count, avg(num_workers) AS mean, stddev_samp(num_workers) AS stddev,
       CAST(min(num_workers) AS DOUBLE) AS min, quantile_cont(num_workers, 0.25) AS q1, quantile_cont(num_workers, 0.5) AS median,
       quantile_cont(num_workers, 0.75) AS q3, CAST(max(num_workers) AS DOUBLE) AS max
FROM cluster_snapshots WHERE num_workers IS NOT NULL GROUP BY node_type_id
