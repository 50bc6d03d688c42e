SELECT path, md5(content) AS digest, md5(content) || '.sql' AS content_name, count(*) OVER (PARTITION BY md5(content)) AS copies FROM sql_scripts
