-- uses: churn_root_cause
SELECT churn_event_id, account_id, report_month, total_usage_count < 100 AS low_engagement,
    total_error_count >= 3 AS high_errors, (avg_satisfaction_score < 3) IS TRUE OR escalation_count > 0 AS poor_support,
    CASE
        WHEN health_tier IS NULL THEN 'no_signal'
        WHEN low_engagement::INT + high_errors::INT + poor_support::INT > 1 THEN 'combination'
        WHEN low_engagement THEN 'low_engagement'
        WHEN high_errors THEN 'high_errors'
        WHEN poor_support THEN 'poor_support'
        ELSE 'none'
    END AS driver
FROM churn_root_cause
