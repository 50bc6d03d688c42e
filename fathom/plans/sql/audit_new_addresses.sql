WITH records AS (
  SELECT coalesce(r.userIdentity.sessionContext.sessionIssuer.arn, r.userIdentity.arn) AS identity, r.sourceIPAddress AS address, r.eventID, r.errorCode,
         timezone('UTC', coalesce(try_strptime(r.eventTime, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(r.eventTime, '%Y-%m-%d %H:%M:%S'))) AS event_ts
  FROM trail_files f, unnest(f.Records) AS u(r)
), known AS (SELECT * FROM records WHERE identity IS NOT NULL AND address IS NOT NULL AND event_ts IS NOT NULL),
seen AS (
  SELECT identity, address, min(event_ts) AS first_seen, max(event_ts) AS last_seen, count(DISTINCT eventID) AS calls,
         count(DISTINCT eventID) FILTER (errorCode IS NOT NULL) AS failed_calls
  FROM known GROUP BY ALL
)
SELECT *, CAST((epoch_us(first_seen) - epoch_us(min(first_seen) OVER (PARTITION BY identity))) // 86400000000 AS INTEGER) AS days_known FROM seen
