SELECT cluster_id, count(*) AS "rows", log10(count(*)) AS log10_rows
FROM cluster_events GROUP BY cluster_id HAVING count(*) > 1
