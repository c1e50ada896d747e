-- uses: stg_feature_usage
WITH terms AS (
    SELECT subscriptions.*, signup_date FROM subscriptions LEFT JOIN accounts USING (account_id)
), comparisons(model_name, rule_name, record_id, found_date, limit_date) AS (
    SELECT 'stg_subscriptions', 'after_as_of', subscription_id, end_date, $as_of FROM terms
    UNION SELECT 'stg_subscriptions', 'before_start', subscription_id, end_date, start_date FROM terms
    UNION SELECT 'stg_subscriptions', 'before_signup', subscription_id, start_date, signup_date FROM terms
    UNION SELECT 'stg_feature_usage', 'before_start', usage_id, usage_date, start_date
    FROM stg_feature_usage JOIN terms USING (subscription_id)
    UNION SELECT 'stg_feature_usage', 'after_end', usage_id, usage_date, end_date
    FROM stg_feature_usage JOIN terms USING (subscription_id)
    UNION SELECT 'stg_support_tickets', 'before_signup', ticket_id, submitted_at::DATE, signup_date
    FROM support_tickets JOIN accounts USING (account_id)
    UNION SELECT 'stg_churn_events', 'before_signup', churn_event_id, churn_date, signup_date
    FROM churn_events JOIN accounts USING (account_id)
)
SELECT *, abs(found_date - limit_date)::INT AS days_off
FROM comparisons
WHERE if(rule_name LIKE 'before%', found_date < limit_date, found_date > limit_date)
