WITH f AS (
  SELECT CAST(length AS DOUBLE) AS v, list_bool_or([r.errorCode IS NOT NULL FOR r IN Records]) AS sel FROM trail_files
), b AS (
  SELECT min(v) AS lo, max(v) AS hi, count(*) AS files, (max(v) - min(v)) / 20 AS w FROM f
), placed AS (
  SELECT CASE WHEN w = 0 THEN 1 ELSE least(CAST(floor((v - lo) / w) AS INTEGER) + 1, 20) END AS bin, coalesce(sel, false) AS sel
  FROM f, b
), bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT bins.bin, lo + (bins.bin - 1) * w AS lower, lo + bins.bin * w AS upper,
       count(placed.bin) FILTER (WHERE sel) AS selected_count,
       count(placed.bin) FILTER (WHERE NOT sel) AS other_count,
       CASE WHEN w = 0 THEN 0.0 ELSE count(placed.bin) / (files * w) END AS density
FROM bins CROSS JOIN b LEFT JOIN placed ON placed.bin = bins.bin
GROUP BY bins.bin, lo, w, files
