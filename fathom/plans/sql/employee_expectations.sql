WITH latest AS (
  SELECT body FROM staff_reports
  WHERE status_code = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.Report_Entry') = 'ARRAY', false) ELSE false END
  ORDER BY fetched_at DESC, report_id DESC LIMIT 1
), e AS (
  SELECT unnest(from_json(body, '{"Report_Entry":[{"employee_id":"VARCHAR","cost_center":"VARCHAR","preferred_name":"VARCHAR","location":"VARCHAR","hire_date":"VARCHAR"}]}').Report_Entry, recursive := true)
  FROM latest
), entries AS (
  SELECT *, regexp_split_to_array(location, '[. ]') AS parts FROM e
), typed AS (
  SELECT *, parts[1] AS region, parts[2] AS country, parts[3] AS state, parts[4] AS office FROM entries
)
SELECT rule, passed, failed, action FROM (
  SELECT 'employee_id_valid' AS rule, count(*) FILTER (WHERE employee_id IS NOT NULL) AS passed, count(*) FILTER (WHERE employee_id IS NULL) AS failed, 'warn' AS action FROM typed
  UNION ALL SELECT 'cost_center_valid', count(*) FILTER (WHERE cost_center IS NOT NULL), count(*) FILTER (WHERE cost_center IS NULL), 'warn' FROM typed
  UNION ALL SELECT 'preferred_name_valid', count(*) FILTER (WHERE preferred_name IS NOT NULL), count(*) FILTER (WHERE preferred_name IS NULL), 'warn' FROM typed
  UNION ALL SELECT 'office_valid', count(*) FILTER (WHERE office IS NOT NULL), count(*) FILTER (WHERE office IS NULL), 'fail' FROM typed
  UNION ALL SELECT 'region_valid', count(*) FILTER (WHERE coalesce(length(region) = 4, false)), count(*) FILTER (WHERE NOT coalesce(length(region) = 4, false)), 'warn' FROM typed
  UNION ALL SELECT 'country_valid', count(*) FILTER (WHERE coalesce(length(country) = 3, false)), count(*) FILTER (WHERE NOT coalesce(length(country) = 3, false)), 'warn' FROM typed
  UNION ALL SELECT 'state_valid', count(*) FILTER (WHERE coalesce(length(state) = 2, false)), count(*) FILTER (WHERE NOT coalesce(length(state) = 2, false)), 'warn' FROM typed
)
