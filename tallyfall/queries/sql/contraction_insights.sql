-- uses: prior_month_health, mrr_movements
SELECT report_month, ifnull(health_tier, 'no_activity') AS prior_health_tier, count(*) AS account_count,
    sum(mrr_change)::DECIMAL(18, 2) AS contraction_mrr,
    count(*) FILTER (support_tickets_count > 0) AS accounts_with_tickets, avg(health_score) AS avg_prior_health_score
FROM mrr_movements
LEFT JOIN prior_month_health USING (account_id, report_month)
WHERE movement_type = 'contraction'
GROUP BY ALL
