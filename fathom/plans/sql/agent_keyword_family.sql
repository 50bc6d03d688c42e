WITH kw(keyword, family) AS (VALUES ('Chrome', 'browser'), ('Python', 'sdk'), ('Java', 'sdk'), ('cli/', 'cli'), ('console', 'console')),
hits AS (SELECT u.user_id, k.keyword, k.family FROM app_users u JOIN kw k ON contains(u.user_agent, k.keyword))
SELECT * FROM hits
UNION ALL
SELECT user_id, NULL, 'other' FROM app_users WHERE user_id NOT IN (SELECT user_id FROM hits)
