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
), events AS (
  SELECT DISTINCT host, cluster_id, event_time, type, list_sort(map_entries(details)) AS d FROM clean WHERE type IS NOT NULL
)
SELECT c.host, c.distinct_clusters, coalesce(e.n, 0) AS distinct_events, c.event_count
FROM (SELECT host, count(DISTINCT cluster_id) AS distinct_clusters, count(*) AS event_count FROM clean GROUP BY host) c
LEFT JOIN (SELECT host, count(*) AS n FROM events GROUP BY host) e ON e.host = c.host
