-- uses: mrr_period_over_period, first_active_month, churn_months
SELECT change.*, event_count IS NOT NULL AS has_churn_event, debut.first_active_month,
    CASE
        WHEN mrr_change < 0 THEN if(has_churn_event, 'churn', 'contraction')
        WHEN previous_mrr > 0 THEN 'expansion'
        ELSE if(report_month = debut.first_active_month, 'new', 'reactivation')
    END AS movement_type
FROM mrr_period_over_period change
JOIN first_active_month debut USING (account_id)
LEFT JOIN churn_months USING (account_id, report_month)
WHERE mrr_change <> 0
