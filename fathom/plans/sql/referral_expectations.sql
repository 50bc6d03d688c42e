WITH prepared AS (
  SELECT curr_title AS current_page_title,
         CASE WHEN regexp_full_match(trim(n, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(n, ' ') AS INTEGER) END AS click_count,
         prev_title AS referrer, type
  FROM page_referrals
)
SELECT 'valid_current_page' AS rule, count(*) FILTER (WHERE current_page_title IS NOT NULL) AS passed,
       count(*) FILTER (WHERE current_page_title IS NULL) AS failed, 'warn' AS action FROM prepared
UNION ALL
SELECT 'valid_count', count(*) FILTER (WHERE coalesce(click_count > 0, false)), count(*) FILTER (WHERE NOT coalesce(click_count > 0, false)), 'fail' FROM prepared
