-- uses: fct_account_health_scorecard
SELECT cohort_month, date_diff('month', cohort_month, report_month)::INT AS months_since, cohort_accounts,
    count(*) AS scored_accounts, count(*) FILTER (health_tier = 'critical') AS critical_accounts,
    avg(health_score) AS avg_health_score
FROM fct_account_health_scorecard
JOIN (
    SELECT account_id, date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_accounts
    FROM accounts
) USING (account_id)
WHERE health_score IS NOT NULL AND months_since >= 0
GROUP BY ALL
