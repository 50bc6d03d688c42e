SELECT statement_type, strategy, error_class, count(*) AS statements FROM conversion_results GROUP BY statement_type, strategy, error_class
