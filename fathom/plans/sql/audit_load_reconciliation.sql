WITH records AS (
  SELECT f.path AS source_file, r.*,
         timezone('UTC', coalesce(try_strptime(r.eventTime, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(r.eventTime, '%Y-%m-%d %H:%M:%S'))) AS event_ts
  FROM trail_files f, unnest(f.Records) AS u(r)
)
SELECT f.path, CAST(len(f.Records) AS BIGINT) AS records, coalesce(c.n, 0) AS loaded_rows, coalesce(c.n, 0) > 0 AS in_table
FROM trail_files f LEFT JOIN (SELECT source_file, count(*) AS n FROM records GROUP BY source_file) c ON c.source_file = f.path
