-- uses: account_monthly_mrr
WITH cohorts AS (
    SELECT report_month AS cohort_month, count(*) AS cohort_accounts, sum(mrr) AS first_mrr,
        unnest(generate_series(0, date_diff('month', report_month, $as_of)))::INT AS months_since
    FROM account_monthly_mrr
    WHERE report_month = first_active_month
    GROUP BY report_month
)
SELECT cohort_month, months_since, cohort_accounts, count(account_id) AS active_accounts,
    ifnull(sum(mrr), 0)::DECIMAL(18, 2) AS mrr, count(account_id) / cohort_accounts AS account_retention,
    ifnull(sum(mrr), 0) / first_mrr AS mrr_retention
FROM cohorts
LEFT JOIN account_monthly_mrr
    ON first_active_month = cohort_month AND report_month = cohort_month + to_months(months_since)
GROUP BY cohort_month, months_since, cohort_accounts, first_mrr
