WITH newest AS (
  SELECT *, max(load_dt) OVER (PARTITION BY cluster_id, "timestamp", type, host) AS newest_load
  FROM cluster_events
)
SELECT cluster_id,
       timezone('UTC', epoch_ms("timestamp")) AS event_time,
       coalesce(type, CASE WHEN contains(details['reason'], 'code=')
                           THEN nullif(regexp_extract(string_split(details['reason'], 'code=')[-1], '^([A-Za-z0-9_]+)', 1), '')
                      END) AS type,
       details, host, load_dt
FROM newest
WHERE load_dt = newest_load
