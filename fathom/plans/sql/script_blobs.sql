SELECT path, encode(content) AS content, CAST(octet_length(encode(content)) AS BIGINT) AS length FROM sql_scripts
