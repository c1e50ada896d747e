-- uses: account_monthly_mrr
SELECT report_month, sum(mrr)::DECIMAL(18, 2) AS ending_mrr, count(*) AS active_accounts
FROM account_monthly_mrr
GROUP BY ALL
