-- uses: staged_cells
-- Every staged value that breaks a rule. Parents of tickets and usage are listed but are no declared checks.
SELECT *, NOT (check_name = 'relationships' AND model_name IN ('stg_support_tickets', 'stg_feature_usage'))
    AS is_declared
FROM (
    SELECT *, CASE
        WHEN cell IS NULL THEN if(suffix(column_name, '_id') OR column_name = 'mrr_amount', 'not_null', NULL)
        WHEN column_position = 1
            THEN if(count(*) OVER (PARTITION BY model_name, column_name, cell) > 1, 'unique', NULL)
        WHEN column_name = 'account_id' AND cell NOT IN (SELECT account_id FROM accounts)
            OR column_name = 'subscription_id' AND cell NOT IN (SELECT subscription_id FROM subscriptions)
            THEN 'relationships'
        WHEN column_name = 'industry'
                AND cell NOT IN ('DevTools', 'EdTech', 'FinTech', 'HealthTech', 'Cybersecurity')
            OR suffix(column_name, 'plan_tier') AND cell NOT IN ('Basic', 'Pro', 'Enterprise')
            OR column_name = 'billing_frequency' AND cell NOT IN ('monthly', 'annual')
            OR column_name = 'priority' AND cell NOT IN ('low', 'medium', 'high', 'urgent')
            THEN 'accepted_values'
    END AS check_name
    FROM staged_cells
)
WHERE check_name IS NOT NULL
