WITH records AS (
  SELECT f.path AS source_file, r.*,
         timezone('UTC', coalesce(try_strptime(r.eventTime, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(r.eventTime, '%Y-%m-%d %H:%M:%S'))) AS event_ts
  FROM trail_files f, unnest(f.Records) AS u(r)
)
SELECT eventName, readOnly, count(*) AS records, count(*) / (SELECT count(*) FROM records) AS share
FROM records GROUP BY eventName, readOnly
