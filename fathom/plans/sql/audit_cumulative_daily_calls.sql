WITH records AS (
  SELECT f.path AS source_file, r.*,
         timezone('UTC', coalesce(try_strptime(r.eventTime, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(r.eventTime, '%Y-%m-%d %H:%M:%S'))) AS event_ts
  FROM trail_files f, unnest(f.Records) AS u(r)
), daily AS (
  SELECT recipientAccountId, CAST(event_ts AS DATE) AS event_date, count(*) AS calls
  FROM records WHERE event_ts IS NOT NULL GROUP BY recipientAccountId, CAST(event_ts AS DATE)
)
SELECT recipientAccountId, event_date, calls,
       CAST(sum(calls) OVER (PARTITION BY recipientAccountId ORDER BY event_date) AS BIGINT) AS cumulative_calls
FROM daily
