-- uses: snapshot_subscriptions
SELECT date_trunc('month', later.valid_from)::DATE AS change_month, earlier.plan_tier AS from_tier,
    later.plan_tier AS to_tier, count(*) AS migrations, count(DISTINCT later.subscription_id) AS subscription_count,
    sum(ifnull(later.mrr_amount, 0) - ifnull(earlier.mrr_amount, 0))::DECIMAL(18, 2) AS mrr_change
FROM snapshot_subscriptions earlier
JOIN snapshot_subscriptions later
    ON later.subscription_id = earlier.subscription_id AND later.version_no = earlier.version_no + 1
WHERE later.plan_tier <> earlier.plan_tier
GROUP BY ALL
