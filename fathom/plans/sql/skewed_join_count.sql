WITH e AS (SELECT cluster_id, host, count(*) AS l FROM cluster_events GROUP BY cluster_id, host),
s AS (SELECT cluster_id, count(*) AS r FROM cluster_snapshots GROUP BY cluster_id),
hot AS (SELECT cluster_id FROM cluster_events GROUP BY cluster_id ORDER BY count(*) DESC, cluster_id LIMIT 1)
SELECT e.host, CAST(sum(l * r) AS BIGINT) AS pairs,
       CAST(coalesce(sum(l * r) FILTER (WHERE e.cluster_id = (SELECT cluster_id FROM hot)), 0) AS BIGINT) AS hot_pairs
FROM e JOIN s ON s.cluster_id = e.cluster_id GROUP BY e.host
