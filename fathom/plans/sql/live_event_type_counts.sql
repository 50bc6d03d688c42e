SELECT type, count(*) AS events FROM cluster_events GROUP BY type
