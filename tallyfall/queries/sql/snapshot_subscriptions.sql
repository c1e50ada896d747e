-- uses: subscription_states
WITH moments AS (
    FROM subscription_states
    QUALIFY row_number() OVER (PARTITION BY subscription_id, updated_at ORDER BY update_id DESC) = 1
), openings AS (
    FROM moments
    WINDOW timeline AS (PARTITION BY subscription_id ORDER BY updated_at NULLS FIRST)
    QUALIFY (plan_tier, seats, mrr_amount) IS DISTINCT FROM lag((plan_tier, seats, mrr_amount)) OVER timeline
)
SELECT subscription_id, (row_number() OVER timeline)::INT AS version_no, plan_tier, seats, mrr_amount,
    updated_at AS valid_from, lead(updated_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW timeline AS (PARTITION BY subscription_id ORDER BY updated_at NULLS FIRST)
