WITH dated AS (
    SELECT 'accounts' AS source_name, signup_date AS day FROM accounts
    UNION ALL SELECT 'subscriptions', start_date FROM subscriptions
    UNION ALL SELECT 'feature_usage', loaded_at::DATE FROM feature_usage
    UNION ALL SELECT 'support_tickets', loaded_at::DATE FROM support_tickets
    UNION ALL SELECT 'churn_events', loaded_at::DATE FROM churn_events
)
SELECT source_name, count(*) AS row_count, count(*) FILTER (day > $as_of) AS future_rows,
    max(day) FILTER (day <= $as_of) AS newest_date, ($as_of - newest_date)::INT AS age_days,
    if(age_days <= 1, 'pass', if(age_days <= 7, 'warn', 'error')) AS status
FROM dated
GROUP BY source_name
