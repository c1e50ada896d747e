-- uses: fct_feature_usage
WITH uses AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS report_month
    FROM fct_feature_usage
    WHERE account_id IS NOT NULL AND usage_date IS NOT NULL
)
SELECT report_month, ifnull(feature_name, 'unknown') AS feature_name, count(*) AS feature_events,
    count(*) FILTER (is_beta_feature) AS beta_events, count(DISTINCT account_id) AS account_count,
    account_count / any_value(active) AS adoption_rate,
    sum(ifnull(usage_count, 0))::BIGINT AS total_usage_count, sum(ifnull(error_count, 0))::BIGINT AS total_error_count,
    if(total_usage_count > 0, total_error_count / total_usage_count, NULL) AS errors_per_use
FROM uses
JOIN (SELECT report_month, count(DISTINCT account_id) AS active FROM uses GROUP BY ALL) USING (report_month)
GROUP BY 1, 2
