WITH s AS (
  SELECT CASE WHEN error_class IS NULL THEN '1. good' WHEN strategy = 'ignore' THEN '1. good'
              WHEN error_class = 'TABLE_OR_VIEW_NOT_FOUND' THEN '2. likely good'
              WHEN error_class IN ('ParseException', 'PARSE_SYNTAX_ERROR') THEN '3. optimize parser for target'
              WHEN error_class = 'UNRESOLVED_ROUTINE' THEN '4. custom function' ELSE 'unknown' END AS status
  FROM conversion_results
)
SELECT status, count(*) AS cnt,
       regexp_replace(CAST(round_even(100.0 * count(*) / (SELECT count(*) FROM s), 1) AS VARCHAR), '\.0$', '') AS pct
FROM s GROUP BY status
