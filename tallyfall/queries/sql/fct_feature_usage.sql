-- uses: stg_feature_usage
SELECT usage_id, subscription_id, account_id, usage_date, feature_name, usage_count, usage_duration_secs,
    (usage_duration_secs / 60)::DECIMAL(18, 2) AS usage_duration_mins, error_count, is_beta_feature
FROM stg_feature_usage
LEFT JOIN subscriptions USING (subscription_id)
