SELECT * EXCLUDE (loaded_at)
FROM feature_usage
QUALIFY row_number() OVER (
    PARTITION BY usage_id
    ORDER BY usage_date DESC NULLS LAST, subscription_id NULLS LAST, feature_name NULLS LAST,
        usage_count NULLS LAST, usage_duration_secs NULLS LAST, error_count NULLS LAST, is_beta_feature NULLS LAST
) = 1
