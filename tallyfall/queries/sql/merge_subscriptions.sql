-- uses: subscription_states
WITH latest AS (
    FROM subscription_states
    QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
), unchanged AS (
    SELECT * EXCLUDE (updated_at, update_id) FROM latest INTERSECT FROM subscriptions
)
SELECT * EXCLUDE (updated_at, update_id), update_id AS last_update_id, CASE
    WHEN subscription_id IN (SELECT subscription_id FROM unchanged) THEN 'unchanged'
    WHEN subscription_id IN (SELECT subscription_id FROM subscriptions) THEN 'updated'
    ELSE 'inserted'
END AS change_kind
FROM latest
