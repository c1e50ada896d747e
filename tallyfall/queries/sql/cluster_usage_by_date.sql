-- uses: fct_feature_usage
SELECT date_trunc('month', usage_date)::DATE AS usage_month, count(*) AS row_count,
    count(DISTINCT account_id) AS account_count, min(usage_date) AS first_date, max(usage_date) AS last_date,
    ifnull(sum(usage_count), 0)::BIGINT AS total_usage_count
FROM fct_feature_usage
GROUP BY ALL
