WITH newest AS (
  SELECT *, max(load_dt) OVER (PARTITION BY cluster_id, "timestamp", type, host) AS newest_load
  FROM cluster_events
), clean AS (
  SELECT cluster_id,
         timezone('UTC', epoch_ms("timestamp")) AS event_time,
         coalesce(type, CASE WHEN contains(details['reason'], 'code=')
                             THEN nullif(regexp_extract(string_split(details['reason'], 'code=')[-1], '^([A-Za-z0-9_]+)', 1), '')
                        END) AS type,
         details, host, load_dt
  FROM newest WHERE load_dt = newest_load
), states AS (
WITH ranked AS (
  SELECT cluster_id, cluster_name, driver_node_type_id, node_type_id, num_workers,
         autoscale['min_workers'] AS autoscale_min, autoscale['max_workers'] AS autoscale_max,
         spark_version, state, host, load_dt,
         row_number() OVER (PARTITION BY cluster_id, load_dt ORDER BY cluster_name DESC NULLS LAST,
             driver_node_type_id DESC NULLS LAST, node_type_id DESC NULLS LAST, num_workers DESC NULLS LAST,
             autoscale_min DESC NULLS LAST, autoscale_max DESC NULLS LAST, spark_version DESC NULLS LAST,
             state DESC NULLS LAST, host DESC NULLS LAST) AS rn
  FROM cluster_snapshots
)
SELECT cluster_id, cluster_name, driver_node_type_id, node_type_id, num_workers, autoscale_min, autoscale_max,
       spark_version, state, host, load_dt
FROM ranked WHERE rn = 1
)
SELECT c.cluster_id, c.event_time, c.type, c.host, s.cluster_name, s.driver_node_type_id, s.node_type_id, s.num_workers,
       s.autoscale_min, s.autoscale_max, s.spark_version, s.load_dt AS snapshot_dt
FROM clean c ASOF LEFT JOIN states s ON s.cluster_id = c.cluster_id AND c.event_time >= s.load_dt
