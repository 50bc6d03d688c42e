WITH d AS (SELECT DISTINCT cluster_id, "timestamp", type FROM cluster_events),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY "timestamp" DESC, type ASC NULLS FIRST) AS recency FROM d)
SELECT cluster_id, CAST(recency AS INTEGER) AS recency, timezone('UTC', epoch_ms("timestamp")) AS event_time, type FROM r WHERE recency <= 10
