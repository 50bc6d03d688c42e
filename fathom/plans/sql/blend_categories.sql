WITH pts AS (
  SELECT l_orderkey, l_linenumber,
         ((l_orderkey * 7919 + l_linenumber * 104729) % 36000 + 36000) % 36000 / 100.0 - 180.0 AS lon,
         ((l_partkey * 6007 + l_suppkey * 3001) % 17000 + 17000) % 17000 / 100.0 - 85.0 AS lat,
         l_returnflag AS category
  FROM lineitem
  WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL AND l_partkey IS NOT NULL AND l_suppkey IS NOT NULL
), proj AS (
  SELECT *, 6378137.0 * (lon * pi() / 180.0) AS x, 6378137.0 * ln(tan(pi() / 4 + (lat * pi() / 180.0) / 2.0)) AS y FROM pts
), ext AS (SELECT min(x) AS xmin, max(x) AS xmax, min(y) AS ymin, max(y) AS ymax FROM proj),
pix AS (
  SELECT CAST(CASE WHEN xmax = xmin THEN 0 ELSE least(floor((x - xmin) / (xmax - xmin) * 900.0), 899) END AS INTEGER) AS px,
         CAST(CASE WHEN ymax = ymin THEN 0 ELSE least(floor((y - ymin) / (ymax - ymin) * 525.0), 524) END AS INTEGER) AS py,
         category
  FROM proj, ext
), grid AS (SELECT px, py, count(*) AS n FROM pix GROUP BY px, py),
cgrid AS (SELECT px, py, category, count(*) AS n FROM pix GROUP BY px, py, category), col(category, r, g, b) AS (VALUES ('A', 255.0, 0.0, 0.0), ('N', 0.0, 128.0, 255.0), ('R', 0.0, 200.0, 0.0))
SELECT px, py, sum(col.r * n) / sum(n) AS r, sum(col.g * n) / sum(n) AS g, sum(col.b * n) / sum(n) AS b
FROM cgrid JOIN col ON col.category = cgrid.category GROUP BY px, py
