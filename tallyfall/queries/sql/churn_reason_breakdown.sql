-- uses: fct_churn_events
SELECT ['industry_reason', 'industry', 'reason', 'total'][1 + grouping(trade, reason)] AS group_level,
    ifnull(trade, 'all') AS industry, ifnull(reason, 'all') AS reason_code, count(*) AS event_count,
    count(DISTINCT account_id) AS account_count, ifnull(sum(refund_amount_usd), 0)::DECIMAL(18, 2) AS refund_total,
    median(days_to_churn) AS median_days_to_churn
FROM (
    SELECT DISTINCT *, ifnull(industry, 'unknown') AS trade, ifnull(reason_code, 'unknown') AS reason
    FROM fct_churn_events
    WHERE is_reactivation IS NOT TRUE
)
GROUP BY CUBE (trade, reason)
HAVING count(*) > 0
