SELECT state, count(*) AS selected FROM cluster_snapshots
WHERE num_workers BETWEEN 4 AND 16 AND coalesce(len(executors), 0) BETWEEN 2 AND 8
GROUP BY state
