-- uses: monthly_subscription_spine
SELECT account_id, report_month, sum(mrr_amount)::DECIMAL(18, 2) AS mrr, count(*) AS subscription_count,
    min(report_month) OVER (PARTITION BY account_id) AS first_active_month
FROM monthly_subscription_spine
WHERE account_id IS NOT NULL
GROUP BY 1, 2
