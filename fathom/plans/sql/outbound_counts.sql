WITH e AS (
  SELECT s.s_nationkey AS origin, c.c_nationkey AS destination
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN supplier s ON l.l_suppkey = s.s_suppkey
  JOIN customer c ON o.o_custkey = c.c_custkey
), f AS (SELECT origin, count(*) AS routes FROM e GROUP BY origin)
SELECT CAST(f.origin AS INTEGER) AS origin, n.n_name AS origin_name, r.r_name AS region_name, routes
FROM f LEFT JOIN nation n ON n.n_nationkey = f.origin LEFT JOIN region r ON r.r_regionkey = n.n_regionkey
WHERE r.r_name IS DISTINCT FROM 'EUROPE'
