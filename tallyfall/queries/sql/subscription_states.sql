SELECT *, NULL::TIMESTAMP AS updated_at, NULL::BIGINT AS update_id FROM subscriptions
UNION BY NAME
SELECT * EXCLUDE (loaded_at) FROM subscription_updates
