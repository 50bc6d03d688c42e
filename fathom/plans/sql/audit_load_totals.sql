SELECT count(*) AS "rows", count(DISTINCT f.path) AS source_files
FROM trail_files f, unnest(f.Records) AS u(r)
