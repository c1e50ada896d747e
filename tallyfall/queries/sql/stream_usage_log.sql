-- uses: fct_feature_usage
FROM fct_feature_usage JOIN (SELECT usage_id, count(*) AS log_rows FROM feature_usage GROUP BY ALL) USING (usage_id)
