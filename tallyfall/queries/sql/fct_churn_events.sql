-- uses: stg_churn_events
SELECT churn_event_id, account_id, industry, country, signup_date, event.* EXCLUDE (churn_event_id, account_id),
    date_trunc('month', churn_date)::DATE AS churn_month, (churn_date - signup_date)::INT AS days_to_churn
FROM stg_churn_events event
LEFT JOIN accounts USING (account_id)
