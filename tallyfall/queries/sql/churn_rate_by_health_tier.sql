-- uses: paying_months
SELECT report_month, health_tier, count(*) AS paying_accounts, sum(mrr)::DECIMAL(18, 2) AS mrr,
    count(*) FILTER (next_movement = 'churn') AS churned_accounts,
    sum(if(next_movement = 'churn', -next_change, 0))::DECIMAL(18, 2) AS churned_mrr,
    churned_accounts / paying_accounts AS churn_rate
FROM paying_months
WHERE report_month < date_trunc('month', $as_of)
GROUP BY 1, 2
