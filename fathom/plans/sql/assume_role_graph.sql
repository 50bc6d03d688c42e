WITH records AS (
  SELECT f.path AS source_file, r.*,
         timezone('UTC', coalesce(try_strptime(r.eventTime, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(r.eventTime, '%Y-%m-%d %H:%M:%S'))) AS event_ts
  FROM trail_files f, unnest(f.Records) AS u(r)
), edges AS (
  SELECT userIdentity.arn AS a, requestParameters['roleArn'] AS b FROM records WHERE eventName = 'AssumeRole'
), e AS (
  SELECT DISTINCT node, other FROM (
    SELECT a AS node, b AS other FROM edges WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
    UNION ALL SELECT b, a FROM edges WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b)
)
SELECT node, list_sort(list(other)) AS neighbours, CAST(count(*) AS INTEGER) AS degree FROM e GROUP BY node
