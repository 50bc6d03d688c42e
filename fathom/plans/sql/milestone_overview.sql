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
), rows AS (
  SELECT *, cluster_id || '_' || CAST(session_number AS VARCHAR) AS session_id,
         CAST((epoch_us(event_time) - epoch_us(session_start)) // 1000000 AS BIGINT) AS seconds_elapsed
  FROM numbered WHERE session_number > 0 AND type IS NOT NULL
), attrs AS (
  SELECT cluster_id, cluster_name, driver_node_type_id, node_type_id, num_workers,
         row_number() OVER (PARTITION BY cluster_id ORDER BY load_dt DESC, cluster_name DESC NULLS LAST,
             driver_node_type_id DESC NULLS LAST, node_type_id DESC NULLS LAST, num_workers DESC NULLS LAST,
             autoscale['min_workers'] DESC NULLS LAST, autoscale['max_workers'] DESC NULLS LAST,
             spark_version DESC NULLS LAST, state DESC NULLS LAST, host DESC NULLS LAST) AS rn
  FROM cluster_snapshots
)
SELECT count(DISTINCT r.host) AS hosts, count(DISTINCT r.cluster_id) AS clusters,
       count(DISTINCT CASE WHEN a.driver_node_type_id IS NOT NULL AND a.node_type_id IS NOT NULL AND a.num_workers IS NOT NULL
                           THEN (a.driver_node_type_id, a.node_type_id, a.num_workers) END) AS configurations,
       count(DISTINCT r.session_id) AS sessions, count(*) AS events
FROM rows r LEFT JOIN attrs a ON a.cluster_id = r.cluster_id AND a.rn = 1
