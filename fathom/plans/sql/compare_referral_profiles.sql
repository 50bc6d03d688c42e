WITH prepared AS (
  SELECT curr_title AS current_page_title,
         CASE WHEN regexp_full_match(trim(n, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(n, ' ') AS INTEGER) END AS click_count,
         prev_title AS referrer, type
  FROM page_referrals
), g AS (
  SELECT CASE type WHEN 'link' THEN 'a' ELSE 'b' END AS g, CAST(click_count AS DOUBLE) AS x
  FROM prepared WHERE click_count IS NOT NULL AND type IN ('link', 'external')
), s AS (
  SELECT g, CAST(count(x) AS DOUBLE) AS n, avg(x) AS mean, stddev_pop(x) AS std, min(x) AS min, max(x) AS max,
         quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.9) AS p90 FROM g GROUP BY g
), l AS (UNPIVOT s ON n, mean, std, min, max, p50, p90 INTO NAME metric VALUE v),
m(metric) AS (VALUES ('n'), ('mean'), ('std'), ('min'), ('max'), ('p50'), ('p90'))
SELECT m.metric, max(l.v) FILTER (WHERE l.g = 'a') AS a, max(l.v) FILTER (WHERE l.g = 'b') AS b
FROM m LEFT JOIN l ON l.metric = m.metric GROUP BY m.metric
