WITH h AS (SELECT path, upper(hex(encode(content))) AS hx FROM sql_scripts),
s AS (
  SELECT path, CASE WHEN starts_with(hx, '89504E47') THEN 'image/png' WHEN starts_with(hx, 'FFD8FF') THEN 'image/jpeg'
                    WHEN starts_with(hx, '1F8B') THEN 'application/gzip' WHEN starts_with(hx, '25504446') THEN 'application/pdf'
                    WHEN starts_with(hx, '504B0304') THEN 'application/zip' END AS sig FROM h
)
SELECT path, coalesce(sig, CASE WHEN ends_with(lower(path), '.sql') THEN 'application/sql' WHEN ends_with(lower(path), '.txt') THEN 'text/plain'
                                ELSE 'application/octet-stream' END) AS mime, sig IS NOT NULL AS by_signature
FROM s
