-- uses: fct_feature_usage
SELECT account_id, date_trunc('month', usage_date)::DATE AS report_month, count(*) AS feature_events,
    sum(usage_count)::BIGINT AS total_usage_count, sum(error_count)::BIGINT AS total_error_count,
    count(*) FILTER (is_beta_feature) AS beta_feature_events,
    (sum(usage_duration_secs) / 60)::DECIMAL(18, 2) AS total_usage_duration_mins
FROM fct_feature_usage
WHERE account_id IS NOT NULL
GROUP BY ALL
