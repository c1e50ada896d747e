-- uses: stg_churn_events
FROM stg_churn_events
