WITH sizes AS (SELECT c_nationkey, count(*) AS n FROM customer GROUP BY c_nationkey),
nat AS (
  SELECT n_nationkey AS id, n_name AS name, n_regionkey IN (SELECT r_regionkey FROM region) AS under_region, n_regionkey, coalesce(s.n, 0) AS size
  FROM nation LEFT JOIN sizes s ON s.c_nationkey = n_nationkey
), total AS (SELECT sum(size) AS t FROM nat)
SELECT -1 AS id, 'world' AS name, CAST(NULL AS INTEGER) AS parent, 0 AS depth,
       CAST((SELECT count(*) FROM region) + (SELECT count(*) FROM nat WHERE NOT under_region) AS INTEGER) AS children,
       CAST((SELECT t FROM total) AS BIGINT) AS subtree_size, CASE WHEN (SELECT t FROM total) = 0 THEN NULL ELSE 1.0 END AS share
UNION ALL
SELECT 1000 + r_regionkey, r_name, -1, 1, CAST((SELECT count(*) FROM nat WHERE under_region AND n_regionkey = r_regionkey) AS INTEGER),
       CAST(coalesce((SELECT sum(size) FROM nat WHERE under_region AND n_regionkey = r_regionkey), 0) AS BIGINT),
       coalesce((SELECT sum(size) FROM nat WHERE under_region AND n_regionkey = r_regionkey), 0) / nullif((SELECT t FROM total), 0)
FROM region
UNION ALL
SELECT id, name, CASE WHEN under_region THEN 1000 + n_regionkey ELSE -1 END, CASE WHEN under_region THEN 2 ELSE 1 END, 0,
       CAST(size AS BIGINT), size / nullif((SELECT t FROM total), 0)
FROM nat
