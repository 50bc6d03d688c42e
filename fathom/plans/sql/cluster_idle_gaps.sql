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
), per AS (
  SELECT cluster_id, session_number, min(session_start) AS session_start, max(event_time) AS last_event,
         max(CASE WHEN type = 'TERMINATED' THEN event_time END) AS stopped_at
  FROM rows GROUP BY cluster_id, session_number
), nxt AS (
  SELECT *, lead(session_start) OVER (PARTITION BY cluster_id ORDER BY session_number) AS next_start FROM per
)
SELECT cluster_id, cluster_id || '_' || CAST(session_number AS VARCHAR) AS session_id, stopped_at, next_start,
       CAST((epoch_us(next_start) - epoch_us(stopped_at)) // 1000000 AS BIGINT) AS idle_seconds
FROM nxt WHERE stopped_at = last_event AND next_start IS NOT NULL
