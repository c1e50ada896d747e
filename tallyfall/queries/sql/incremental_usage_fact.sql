-- uses: fct_feature_usage
SELECT fact.*, min(if(loaded_at < '2025-10-01', 0, if(loaded_at < '2025-11-01', 1, 2))) AS batch_no
FROM fct_feature_usage fact
JOIN feature_usage raw USING (usage_id)
WHERE (raw.subscription_id, raw.usage_date, raw.feature_name, raw.usage_count, raw.usage_duration_secs,
        raw.error_count, raw.is_beta_feature)
    IS NOT DISTINCT FROM (fact.subscription_id, fact.usage_date, fact.feature_name, fact.usage_count,
        fact.usage_duration_secs, fact.error_count, fact.is_beta_feature)
GROUP BY ALL
