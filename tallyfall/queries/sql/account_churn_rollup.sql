SELECT account_id, count(churn_event_id) AS churn_event_count, max(churn_date) AS last_churn_date,
    bool_or(is_reactivation) AS has_reactivation,
    string_agg(DISTINCT reason_code, ', ' ORDER BY reason_code) AS churn_reasons,
    sum(refund_amount_usd)::DECIMAL(18, 2) AS total_refund_amount
FROM churn_events
WHERE account_id IS NOT NULL
GROUP BY ALL
