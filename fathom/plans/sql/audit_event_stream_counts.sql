WITH records AS (
  SELECT r.eventName,
         timezone('UTC', coalesce(try_strptime(r.eventTime, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(r.eventTime, '%Y-%m-%d %H:%M:%S'))) AS event_ts
  FROM trail_files f, unnest(f.Records) AS u(r)
)
SELECT event_ts, eventName, count(*) AS calls FROM records GROUP BY event_ts, eventName
