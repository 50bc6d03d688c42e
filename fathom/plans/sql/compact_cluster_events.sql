SELECT * FROM cluster_events
