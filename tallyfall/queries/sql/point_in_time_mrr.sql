-- uses: subscription_states
WITH known AS (
    FROM (
        SELECT *, unnest(generate_series($as_of, $feed_end, INTERVAL 1 DAY))::DATE AS state_date
        FROM subscription_states
    )
    WHERE updated_at IS NULL OR updated_at::DATE <= state_date
    QUALIFY row_number() OVER (
        PARTITION BY subscription_id, state_date ORDER BY updated_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT state_date, ifnull(plan_tier, 'unknown') AS plan_tier, count(*) AS subscription_count,
    sum(mrr_amount)::DECIMAL(18, 2) AS mrr
FROM known
WHERE NOT is_trial AND mrr_amount > 0 AND start_date <= state_date AND (end_date <= state_date) IS NOT TRUE
GROUP BY ALL
