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
), numbered AS (
  SELECT *,
         sum(CASE WHEN type IN ('STARTING', 'CREATING', 'RESTARTING', 'EDITED') THEN 1 ELSE 0 END)
             OVER (PARTITION BY cluster_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number,
         max(CASE WHEN type IN ('STARTING', 'CREATING', 'RESTARTING', 'EDITED') THEN event_time END)
             OVER (PARTITION BY cluster_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
  FROM clean
), sessions AS (
  SELECT cluster_id, session_number, min(session_start) AS start,
         coalesce(min(event_time) FILTER (WHERE type IN ('TERMINATING', 'TERMINATED')), max(event_time)) AS stop
  FROM numbered WHERE session_number > 0 GROUP BY cluster_id, session_number
), attributes AS (
WITH ranked AS (
  SELECT cluster_id, cluster_name, driver_node_type_id, node_type_id, num_workers,
         autoscale['min_workers'] AS autoscale_min, autoscale['max_workers'] AS autoscale_max,
         spark_version, state, host, load_dt,
         row_number() OVER (PARTITION BY cluster_id ORDER BY load_dt DESC, cluster_name DESC NULLS LAST,
             driver_node_type_id DESC NULLS LAST, node_type_id DESC NULLS LAST, num_workers DESC NULLS LAST,
             autoscale_min DESC NULLS LAST, autoscale_max DESC NULLS LAST, spark_version DESC NULLS LAST,
             state DESC NULLS LAST, host DESC NULLS LAST) AS rn
  FROM cluster_snapshots
)
SELECT cluster_id, cluster_name, driver_node_type_id, node_type_id, num_workers, autoscale_min, autoscale_max,
       spark_version, state, host, load_dt
FROM ranked WHERE rn = 1
)
SELECT a.node_type_id, a.driver_node_type_id, a.num_workers, count(DISTINCT s.cluster_id) AS clusters, count(*) AS sessions,
       CAST(sum((epoch_us(stop) - epoch_us(start)) // 1000000) AS BIGINT) AS running_seconds
FROM sessions s LEFT JOIN attributes a ON a.cluster_id = s.cluster_id GROUP BY ALL
