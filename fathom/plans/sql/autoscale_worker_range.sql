WITH ranked AS (
  SELECT cluster_id, autoscale['min_workers'] AS lo, autoscale['max_workers'] AS hi,
         row_number() OVER (PARTITION BY cluster_id ORDER BY load_dt DESC, cluster_name DESC NULLS LAST,
             driver_node_type_id DESC NULLS LAST, node_type_id DESC NULLS LAST, num_workers DESC NULLS LAST,
             autoscale['min_workers'] DESC NULLS LAST, autoscale['max_workers'] DESC NULLS LAST,
             spark_version DESC NULLS LAST, state DESC NULLS LAST, host DESC NULLS LAST) AS rn
  FROM cluster_snapshots
)
SELECT cluster_id, CAST(w AS BIGINT) AS workers
FROM ranked, range(lo, hi + 1) t(w)
WHERE rn = 1 AND lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi
