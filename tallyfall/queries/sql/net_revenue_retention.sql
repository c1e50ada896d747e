-- uses: account_monthly_mrr
SELECT report_month, count(*) AS base_accounts, count(mrr) AS retained_accounts,
    sum(earlier)::DECIMAL(18, 2) AS base_mrr, sum(ifnull(mrr, 0))::DECIMAL(18, 2) AS current_mrr,
    sum(least(earlier, ifnull(mrr, 0)))::DECIMAL(18, 2) AS kept_mrr,
    current_mrr / base_mrr AS net_retention, kept_mrr / base_mrr AS gross_retention
FROM (
    SELECT account_id, (report_month + INTERVAL 1 YEAR)::DATE AS report_month, mrr AS earlier
    FROM account_monthly_mrr
)
LEFT JOIN account_monthly_mrr USING (account_id, report_month)
WHERE report_month <= $as_of
GROUP BY report_month
