SELECT 'cluster_events' AS table_name, count(*) AS "rows" FROM cluster_events
UNION ALL SELECT 'cluster_snapshots', count(*) FROM cluster_snapshots
UNION ALL SELECT 'trail_files', count(*) FROM trail_files
UNION ALL SELECT 'app_users', count(*) FROM app_users
UNION ALL SELECT 'user_updates', count(*) FROM user_updates
UNION ALL SELECT 'user_identifiers', count(*) FROM user_identifiers
UNION ALL SELECT 'user_requests', count(*) FROM user_requests
UNION ALL SELECT 'refresh_runs', count(*) FROM refresh_runs
UNION ALL SELECT 'staff_reports', count(*) FROM staff_reports
UNION ALL SELECT 'page_referrals', count(*) FROM page_referrals
UNION ALL SELECT 'sql_scripts', count(*) FROM sql_scripts
UNION ALL SELECT 'conversion_results', count(*) FROM conversion_results
