SELECT cluster_id, "timestamp", type, host,
       CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY "timestamp" NULLS FIRST, type NULLS FIRST, host NULLS FIRST) AS INTEGER) AS event_number
FROM cluster_events
