-- uses: account_monthly_mrr
SELECT account_id, report_month, sum(now)::DECIMAL(18, 2) AS current_mrr,
    sum(earlier)::DECIMAL(18, 2) AS previous_mrr, sum(now - earlier)::DECIMAL(18, 2) AS mrr_change
FROM (
    SELECT account_id, report_month, mrr AS now, 0 AS earlier FROM account_monthly_mrr
    UNION ALL
    SELECT account_id, (report_month + INTERVAL 1 MONTH)::DATE, 0, mrr FROM account_monthly_mrr
)
WHERE report_month IN (SELECT report_month FROM account_monthly_mrr)
GROUP BY ALL
