-- uses: stg_support_tickets, stg_churn_events
SELECT source_name, record_id, count(*) AS row_count, count(DISTINCT record) AS version_count
FROM (
    SELECT 'accounts' AS source_name, account_id AS record_id, to_json(accounts) AS record FROM accounts
    UNION ALL SELECT 'subscriptions', subscription_id, to_json(subscriptions) FROM subscriptions
    UNION ALL SELECT 'feature_usage', usage_id, to_json(raw) FROM (SELECT * EXCLUDE (loaded_at) FROM feature_usage) raw
    UNION ALL SELECT 'support_tickets', ticket_id, to_json(raw) FROM stg_support_tickets raw
    UNION ALL SELECT 'churn_events', churn_event_id, to_json(raw) FROM stg_churn_events raw
)
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
