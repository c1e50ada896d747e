-- uses: prior_month_health, mrr_movements
SELECT account_id, report_month, previous_mrr, current_mrr, mrr_change, health_score AS prior_health_score,
    (
        SELECT min(loss.report_month) FROM mrr_movements loss
        WHERE loss.account_id = gain.account_id AND loss.report_month > gain.report_month
            AND loss.movement_type = 'churn'
    ) AS next_churn_month
FROM mrr_movements gain
JOIN prior_month_health USING (account_id, report_month)
WHERE movement_type = 'expansion' AND health_tier = 'critical'
