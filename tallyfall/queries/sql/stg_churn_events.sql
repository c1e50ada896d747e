SELECT * EXCLUDE (loaded_at) FROM churn_events
