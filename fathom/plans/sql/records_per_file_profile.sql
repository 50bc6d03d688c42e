WITH v AS (
  SELECT string_split(path, '/')[list_position(string_split(path, '/'), 'logs') + 2] AS region, CAST(len(Records) AS DOUBLE) AS x
  FROM trail_files
)
SELECT region, count(x) AS n, avg(x) AS mean, stddev_pop(x) AS std, min(x) AS min, max(x) AS max,
       CASE WHEN stddev_pop(x) <> 0 THEN avg(power(x - m, 3)) / power(stddev_pop(x), 3) END AS skewness,
       CASE WHEN stddev_pop(x) <> 0 THEN avg(power(x - m, 4)) / power(stddev_pop(x), 4) - 3 END AS excess_kurtosis,
       quantile_cont(x, [0.001, 0.01, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.99, 0.999]) AS quantiles
FROM (SELECT *, avg(x) OVER (PARTITION BY region) AS m FROM v)
GROUP BY region
