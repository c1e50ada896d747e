WITH loads AS (
    SELECT 'feature_usage' AS source_name, usage_id AS id, loaded_at, subscription_id AS parent,
        subscription_id IN (SELECT subscription_id FROM subscriptions) AS known
    FROM feature_usage
    UNION ALL
    SELECT 'support_tickets', ticket_id, loaded_at, account_id, account_id IN (SELECT account_id FROM accounts)
    FROM support_tickets
    UNION ALL
    SELECT 'churn_events', churn_event_id, loaded_at, account_id, account_id IN (SELECT account_id FROM accounts)
    FROM churn_events
)
SELECT source_name, loaded_at::DATE AS load_date, count(*) AS rows_loaded,
    count(*) FILTER (delivery > 1) AS repeated_rows, count(*) - count(parent) AS null_references,
    count(parent) FILTER (NOT known) AS unknown_references
FROM (SELECT *, row_number() OVER (PARTITION BY source_name, id ORDER BY loaded_at) AS delivery FROM loads)
GROUP BY ALL
