WITH records AS (
  SELECT f.path AS source_file, r.*,
         timezone('UTC', coalesce(try_strptime(r.eventTime, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(r.eventTime, '%Y-%m-%d %H:%M:%S'))) AS event_ts
  FROM trail_files f, unnest(f.Records) AS u(r)
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, userIdentity.arn) AS INTEGER) AS rank, userIdentity.arn AS arn,
       count(*) AS calls, count(errorCode) AS errors
FROM records WHERE userIdentity.arn IS NOT NULL GROUP BY userIdentity.arn
ORDER BY calls DESC, arn LIMIT 10
