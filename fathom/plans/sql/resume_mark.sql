WITH last AS (
  SELECT CAST(max_by(start_time, run_id) AS DATE) AS as_of_date FROM refresh_runs WHERE end_time IS NOT NULL
)
SELECT as_of_date,
       (SELECT min_by(max_request_id, run_id) FROM refresh_runs r WHERE CAST(r.start_time AS DATE) = last.as_of_date - 1) AS mark
FROM last
