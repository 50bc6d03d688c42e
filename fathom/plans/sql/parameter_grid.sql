SELECT CAST(w.num_workers AS INTEGER) AS workers, p.partitions, a.alpha
FROM (SELECT DISTINCT num_workers FROM cluster_snapshots WHERE num_workers IS NOT NULL) w,
     (VALUES (200), (2000)) p(partitions), (VALUES (1.0001::DOUBLE), (1.1::DOUBLE), (1.5::DOUBLE)) a(alpha)
