SELECT cluster_id, node_type_id, driver_node_type_id, map_from_entries(a) AS autoscale, map_from_entries(t) AS custom_tags,
       count(*) AS snapshots
FROM (SELECT *, list_sort(map_entries(autoscale)) AS a, list_sort(map_entries(custom_tags)) AS t FROM cluster_snapshots)
GROUP BY cluster_id, node_type_id, driver_node_type_id, a, t
