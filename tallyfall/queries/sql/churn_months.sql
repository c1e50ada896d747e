SELECT account_id, date_trunc('month', churn_date)::DATE AS report_month,
    count(DISTINCT churn_event_id) AS event_count
FROM churn_events
WHERE account_id IS NOT NULL AND churn_date IS NOT NULL AND is_reactivation IS NOT TRUE
GROUP BY ALL
