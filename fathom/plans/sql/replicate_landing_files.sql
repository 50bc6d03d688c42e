SELECT CAST(c AS INTEGER) AS copy, 'copy=' || CAST(c AS VARCHAR) || '/' || regexp_extract(path, '^[^/]*//[^/]*/(.*)$', 1) AS path,
       modification_time, length, CAST(len(Records) AS INTEGER) AS records
FROM trail_files, range(0, 50) t(c)
