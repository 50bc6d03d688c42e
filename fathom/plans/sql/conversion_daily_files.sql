SELECT CAST(insert_dt AS DATE) AS insert_date, count(*) AS statements, count(DISTINCT file_path) AS files,
       count(DISTINCT CASE WHEN file_path IS NOT NULL AND statement_type IS NOT NULL THEN (file_path, statement_type) END) AS file_types,
       count(error_class) AS failed
FROM conversion_results GROUP BY CAST(insert_dt AS DATE)
