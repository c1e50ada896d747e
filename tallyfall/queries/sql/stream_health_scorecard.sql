-- uses: fct_account_health_scorecard
SELECT account_id, report_month, feature_events, total_usage_count, total_error_count, support_tickets_count,
    escalation_count, health_score, health_tier
FROM fct_account_health_scorecard
