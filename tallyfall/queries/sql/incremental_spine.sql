-- uses: merge_subscriptions
SELECT subscription_id, account_id,
    unnest(range(
        date_trunc('month', start_date), ifnull(date_trunc('month', end_date), $feed_end + 1), INTERVAL 1 MONTH
    ))::DATE AS report_month,
    plan_tier, seats, mrr_amount,
    start_date, end_date, upgrade_flag, downgrade_flag, churn_flag, billing_frequency
FROM merge_subscriptions
WHERE NOT is_trial AND mrr_amount > 0
