-- uses: fct_account_health_scorecard
SELECT account_id, report_month, churn_event_id, reason_code, health_score, health_tier, total_error_count,
    avg_satisfaction_score, escalation_count, total_usage_count
FROM (
    SELECT *, date_trunc('month', churn_date)::DATE AS report_month
    FROM churn_events WHERE is_reactivation IS NOT TRUE
)
LEFT JOIN fct_account_health_scorecard USING (account_id, report_month)
