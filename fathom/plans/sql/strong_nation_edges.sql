WITH e AS (
  SELECT s.s_nationkey AS origin, c.c_nationkey AS destination
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN supplier s ON l.l_suppkey = s.s_suppkey
  JOIN customer c ON o.o_custkey = c.c_custkey
), w AS (
  SELECT least(origin, destination) AS a, greatest(origin, destination) AS b, count(*) AS weight
  FROM e WHERE origin IS NOT NULL AND destination IS NOT NULL AND origin <> destination GROUP BY 1, 2
)
SELECT CAST(a AS INTEGER) AS a, CAST(b AS INTEGER) AS b, x.n_name AS a_name, y.n_name AS b_name, weight
FROM w LEFT JOIN nation x ON x.n_nationkey = w.a LEFT JOIN nation y ON y.n_nationkey = w.b WHERE weight >= 20
