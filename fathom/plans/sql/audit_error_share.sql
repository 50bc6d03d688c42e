WITH records AS (
  SELECT f.path AS source_file, r.*,
         timezone('UTC', coalesce(try_strptime(r.eventTime, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(r.eventTime, '%Y-%m-%d %H:%M:%S'))) AS event_ts
  FROM trail_files f, unnest(f.Records) AS u(r)
)
SELECT eventSource, count(*) AS calls, count(errorCode) AS errors, 100.0 * count(errorCode) / count(*) AS error_pct,
       regexp_replace(CAST(round_even(100.0 * count(errorCode) / count(*), 1) AS VARCHAR), '\.0$', '') AS error_pct_text
FROM records GROUP BY eventSource
