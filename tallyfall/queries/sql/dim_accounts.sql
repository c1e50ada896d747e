-- uses: stg_accounts, account_subscription_rollup, account_churn_rollup
SELECT * RENAME (total_mrr AS current_total_mrr),
    (coalesce(last_churn_date, $as_of) - signup_date)::INT AS account_lifetime_days
FROM stg_accounts
LEFT JOIN account_subscription_rollup USING (account_id)
LEFT JOIN account_churn_rollup USING (account_id)
