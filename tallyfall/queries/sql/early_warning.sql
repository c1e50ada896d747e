-- uses: prior_month_health, account_monthly_mrr
WITH critical AS (
    SELECT *, report_month - to_months(row_number() OVER (PARTITION BY account_id ORDER BY report_month)::INT) AS run
    FROM prior_month_health
    WHERE health_tier = 'critical' AND report_month IS NOT NULL
)
SELECT account_id, report_month, mrr, health_score AS prior_health_score, critical_months
FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, run ORDER BY report_month)::INT AS critical_months
    FROM critical
)
JOIN account_monthly_mrr USING (account_id, report_month)
