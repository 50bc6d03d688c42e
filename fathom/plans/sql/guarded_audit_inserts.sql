-- Per delivered file: its records, the rules that they break, and how many were stored (all or none).
WITH records AS (
  SELECT f.path, f.modification_time, r.eventID, r.eventTime,
         timezone('UTC', coalesce(try_strptime(r.eventTime, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(r.eventTime, '%Y-%m-%d %H:%M:%S'))) AS event_ts
  FROM trail_files f, unnest(f.Records) AS u(r)
),
broken AS (
  SELECT path, 'nn_event_id' AS rule FROM records WHERE eventID IS NULL
  UNION SELECT path, 'nn_event_time' FROM records WHERE eventTime IS NULL
  UNION SELECT path, 'ck_event_before_delivery' FROM records WHERE event_ts IS NULL OR event_ts > modification_time
),
names AS (SELECT path, list(rule ORDER BY rule) AS broken_rules FROM broken GROUP BY path)
SELECT path, len(Records) AS records, coalesce(broken_rules, []::VARCHAR[]) AS broken_rules,
       CASE WHEN broken_rules IS NULL THEN len(Records) ELSE 0 END AS stored_records
FROM trail_files LEFT JOIN names USING (path)
