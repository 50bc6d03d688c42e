WITH inventory AS (
WITH b AS (
  SELECT path, regexp_replace(unnest(string_split(content, chr(10) || 'GO' || chr(10))), '^\s+|\s+$', '', 'g') AS batch,
         generate_subscripts(string_split(content, chr(10) || 'GO' || chr(10)), 1) AS bi
  FROM sql_scripts
), p AS (
  SELECT path, bi, unnest(string_split(batch, ';')) AS statement, generate_subscripts(string_split(batch, ';'), 1) AS pi FROM b
), k AS (
  SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY bi, pi) AS INTEGER) AS position, statement FROM p WHERE length(statement) > 3
)
SELECT path, position, statement,
       CASE WHEN regexp_matches(statement, '(^|[^A-Za-z0-9_])SELECT([^A-Za-z0-9_].*[^A-Za-z0-9_]|[^A-Za-z0-9_])INTO([^A-Za-z0-9_]|$)', 'is') THEN 'SELECT INTO'
            WHEN regexp_matches(statement, '(^|[^A-Za-z0-9_])UPDATE([^A-Za-z0-9_].*[^A-Za-z0-9_]|[^A-Za-z0-9_])FROM([^A-Za-z0-9_]|$)', 'is') THEN 'UPDATE FROM'
            WHEN regexp_matches(statement, '(^|[^A-Za-z0-9_])CREATE([^A-Za-z0-9_].*[^A-Za-z0-9_]|[^A-Za-z0-9_])(PROC|PROCEDURE)([^A-Za-z0-9_]|$)', 'is') THEN 'CREATE PROCEDURE'
            WHEN regexp_matches(statement, '^\s*DECLARE([^A-Za-z0-9_]|$)', 'is') THEN 'DECLARE' ELSE '' END AS statement_type,
       CASE WHEN regexp_matches(statement, '(^|[^A-Za-z0-9_])SELECT([^A-Za-z0-9_].*[^A-Za-z0-9_]|[^A-Za-z0-9_])INTO([^A-Za-z0-9_]|$)', 'is') THEN 'CTAS'
            WHEN regexp_matches(statement, '(^|[^A-Za-z0-9_])UPDATE([^A-Za-z0-9_].*[^A-Za-z0-9_]|[^A-Za-z0-9_])FROM([^A-Za-z0-9_]|$)', 'is') THEN 'MERGE INTO'
            WHEN regexp_matches(statement, '(^|[^A-Za-z0-9_])CREATE([^A-Za-z0-9_].*[^A-Za-z0-9_]|[^A-Za-z0-9_])(PROC|PROCEDURE)([^A-Za-z0-9_]|$)', 'is') THEN 'Notebook'
            WHEN regexp_matches(statement, '^\s*DECLARE([^A-Za-z0-9_]|$)', 'is') THEN 'SET var.<variable> = ' ELSE '' END AS strategy
FROM k
), statements AS (
  SELECT path, count(*) AS n FROM inventory GROUP BY path
), results AS (
  SELECT file_path, count(*) AS results, count(*) FILTER (WHERE error_class IS NULL OR strategy = 'ignore') AS good,
         list_sort(list_distinct(list(error_class) FILTER (WHERE error_class IS NOT NULL AND strategy IS DISTINCT FROM 'ignore'))) AS errors,
         max(insert_dt) AS last_converted
  FROM conversion_results GROUP BY file_path
), paths AS (
  SELECT path FROM sql_scripts UNION SELECT file_path FROM conversion_results
)
SELECT p.path, coalesce(s.n, 0) AS statements, coalesce(r.results, 0) AS results, coalesce(r.good, 0) AS good,
       coalesce(r.errors, []) AS blocking_errors, r.last_converted,
       CASE WHEN p.path NOT IN (SELECT path FROM sql_scripts WHERE path IS NOT NULL) THEN 'no script' WHEN r.results IS NULL THEN 'not begun'
            WHEN r.good = r.results THEN 'ready' ELSE 'blocked' END AS state
FROM paths p LEFT JOIN statements s ON s.path = p.path LEFT JOIN results r ON r.file_path = p.path WHERE p.path IS NOT NULL
