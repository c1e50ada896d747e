-- uses: stg_subscriptions
SELECT subscription_id, account_id, account_name, industry, term.* EXCLUDE (subscription_id, account_id),
    (coalesce(end_date, $as_of) - start_date)::INT AS subscription_duration_days,
    if(term.is_trial, 'trial', if(term.churn_flag, 'churned', if(is_active, 'active', 'inactive')))
        AS subscription_status
FROM stg_subscriptions term
LEFT JOIN accounts USING (account_id)
