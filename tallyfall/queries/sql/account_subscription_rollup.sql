-- uses: stg_subscriptions
SELECT account_id, count(subscription_id) AS total_subscriptions,
    count(*) FILTER (is_active) AS active_subscriptions, sum(mrr_amount)::DECIMAL(18, 2) AS total_mrr,
    min(start_date) AS first_subscription_date, max(start_date) AS latest_subscription_date,
    max(plan_tier) FILTER (is_active) AS current_plan_tier,
    count(*) FILTER (upgrade_flag) AS total_upgrades, count(*) FILTER (downgrade_flag) AS total_downgrades
FROM stg_subscriptions
WHERE account_id IS NOT NULL
GROUP BY ALL
