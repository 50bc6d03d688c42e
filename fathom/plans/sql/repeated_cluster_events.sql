SELECT cluster_id, "timestamp", type, map_from_entries(d) AS details, host, load_dt, count(*) AS copies
FROM (SELECT *, list_sort(map_entries(details)) AS d FROM cluster_events)
GROUP BY cluster_id, "timestamp", type, d, host, load_dt
HAVING count(*) > 1
