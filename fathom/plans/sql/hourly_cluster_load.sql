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
), spans AS (
  SELECT cluster_id, epoch_ms(start) AS a, epoch_ms(stop) AS b FROM sessions WHERE stop > start
), parts AS (
  SELECT cluster_id, h, greatest(a, h * 3600000) AS a, least(b, (h + 1) * 3600000) AS b
  FROM (SELECT *, unnest(range(a // 3600000, (b - 1) // 3600000 + 1)) AS h FROM spans)
), peaks AS (
  SELECT h, max(n) AS peak FROM (
    SELECT s.h, s.a, count(DISTINCT r.cluster_id) AS n FROM parts s JOIN parts r ON r.h = s.h AND r.a <= s.a AND r.b > s.a GROUP BY s.h, s.a
  ) GROUP BY h
)
SELECT timezone('UTC', epoch_ms(h * 3600000)) AS hour, count(DISTINCT cluster_id) AS clusters, sum(b - a) / 1000 AS running_seconds, any_value(peak) AS peak_clusters
FROM parts JOIN peaks USING (h) GROUP BY h
