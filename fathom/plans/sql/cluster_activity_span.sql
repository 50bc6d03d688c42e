SELECT cluster_id,
       timezone('UTC', epoch_ms(min("timestamp"))) AS first_event,
       timezone('UTC', epoch_ms(max("timestamp"))) AS last_event,
       min(load_dt) AS first_load, max(load_dt) AS last_load,
       count(DISTINCT load_dt) AS loads, count(*) AS event_rows,
       count(*) FILTER (WHERE type IS NULL) AS null_type_rows
FROM cluster_events GROUP BY cluster_id
