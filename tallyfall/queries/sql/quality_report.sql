-- uses: model_rows, check_waterfall_balances
WITH keyed(model_name, column_name) AS (
    VALUES ('stg_accounts', 'account_id'), ('dim_accounts', 'account_id'),
        ('stg_subscriptions', 'subscription_id'), ('fct_subscriptions', 'subscription_id'),
        ('stg_feature_usage', 'usage_id'), ('fct_feature_usage', 'usage_id'),
        ('stg_support_tickets', 'ticket_id'), ('fct_support_tickets', 'ticket_id'),
        ('stg_churn_events', 'churn_event_id'), ('fct_churn_events', 'churn_event_id'),
        ('reporting_mrr_summary', 'report_month'), ('reporting_account_health_summary', 'report_month')
), required(model_name, column_names) AS (
    VALUES ('stg_subscriptions', ['account_id', 'mrr_amount']), ('stg_feature_usage', ['subscription_id']),
        ('stg_support_tickets', ['account_id']), ('stg_churn_events', ['account_id']),
        ('monthly_subscription_spine', ['subscription_id', 'report_month']),
        ('fct_account_health_scorecard', ['account_id', 'report_month']),
        ('reporting_mrr_waterfall', ['report_month', 'movement_type', 'account_count'])
), listed(model_name, column_name, accepted) AS (
    VALUES ('stg_accounts', 'industry', ['DevTools', 'EdTech', 'FinTech', 'HealthTech', 'Cybersecurity']),
        ('stg_accounts', 'initial_plan_tier', ['Basic', 'Pro', 'Enterprise']),
        ('stg_subscriptions', 'plan_tier', ['Basic', 'Pro', 'Enterprise']),
        ('stg_subscriptions', 'billing_frequency', ['monthly', 'annual']),
        ('stg_support_tickets', 'priority', ['low', 'medium', 'high', 'urgent']),
        ('fct_subscriptions', 'subscription_status', ['trial', 'churned', 'active', 'inactive']),
        ('fct_support_tickets', 'resolution_speed_tier', ['fast', 'normal', 'slow', 'very_slow']),
        ('fct_account_health_scorecard', 'health_tier', ['healthy', 'at_risk', 'critical', 'no_activity']),
        ('reporting_mrr_waterfall', 'movement_type', ['new', 'expansion', 'reactivation', 'contraction', 'churn'])
), declared AS (
    SELECT *, unnest(['unique', 'not_null']) AS check_name FROM keyed
    UNION ALL BY NAME SELECT model_name, unnest(column_names) AS column_name, 'not_null' AS check_name FROM required
    UNION ALL BY NAME SELECT *, 'accepted_values' AS check_name FROM listed
    UNION ALL BY NAME FROM (
        VALUES ('stg_subscriptions', 'account_id', 'relationships'),
            ('stg_churn_events', 'account_id', 'relationships'),
            ('monthly_subscription_spine', 'mrr_amount', 'no_negative_mrr'),
            ('reporting_mrr_summary', 'ending_mrr', 'waterfall_balances')
    ) remaining(model_name, column_name, check_name)
), cells AS (
    SELECT model_name, check_name, column_name, record ->> column_name AS cell, count(*) AS n
    FROM declared JOIN model_rows USING (model_name)
    GROUP BY ALL
), counted AS (
    SELECT model_name, check_name, column_name, ifnull(sum(CASE check_name
        WHEN 'unique' THEN (cell IS NOT NULL AND n > 1)::INT
        WHEN 'not_null' THEN n * (cell IS NULL)::INT
        WHEN 'accepted_values' THEN n * (NOT list_contains(accepted, cell))::INT
        WHEN 'relationships' THEN n * (cell IS NOT NULL AND cell NOT IN (SELECT account_id FROM accounts))::INT
        WHEN 'no_negative_mrr' THEN n * prefix(cell, '-')::INT
    END), 0)::BIGINT AS found
    FROM declared LEFT JOIN cells USING (model_name, check_name, column_name)
    GROUP BY ALL
)
SELECT model_name, check_name, column_name, failures, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT *, if(check_name = 'waterfall_balances',
        (SELECT count(*) FROM check_waterfall_balances WHERE is_violation), found) AS failures
    FROM counted
)
