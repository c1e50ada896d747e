-- uses: account_monthly_mrr, fct_account_health_scorecard
WITH pairs AS (
    SELECT paying.account_id, paying.report_month, mrr, health.* EXCLUDE (account_id, report_month),
        date_diff('month', health.report_month, paying.report_month) < 3 AS is_recent
    FROM account_monthly_mrr paying
    LEFT JOIN fct_account_health_scorecard health
        ON health.account_id = paying.account_id
        AND health.report_month BETWEEN paying.report_month - INTERVAL 5 MONTH AND paying.report_month
)
SELECT account_id, report_month, mrr,
    sum(if(is_recent, total_usage_count, 0))::BIGINT AS recent_usage,
    sum(if(NOT is_recent, total_usage_count, 0))::BIGINT AS earlier_usage,
    sum(if(is_recent, total_error_count, 0))::BIGINT AS recent_errors,
    sum(if(is_recent, support_tickets_count, 0))::BIGINT AS recent_tickets,
    avg(health_score) FILTER (is_recent) AS recent_health_score,
    if(earlier_usage > 0, recent_usage / earlier_usage, NULL) AS usage_ratio
FROM pairs
WHERE report_month <= $as_of
GROUP BY 1, 2, 3
