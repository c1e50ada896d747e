-- uses: monthly_subscription_spine
SELECT model_name, ifnull(len(amounts), 0) AS rows_checked, ifnull(len(negative), 0) AS negative_rows,
    ifnull(list_sum(negative), 0)::DECIMAL(18, 2) AS negative_mrr, if(negative_rows = 0, 'pass', 'fail') AS status
FROM (
    SELECT *, [amount FOR amount IN amounts IF amount < 0] AS negative
    FROM (
        SELECT 'stg_subscriptions' AS model_name, list(mrr_amount) AS amounts FROM subscriptions
        UNION ALL SELECT 'monthly_subscription_spine', list(mrr_amount) FROM monthly_subscription_spine
    )
)
