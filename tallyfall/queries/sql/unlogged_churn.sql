-- uses: mrr_movements
WITH unaccounted AS (
    FROM churn_events logged
    WHERE NOT EXISTS (
        FROM mrr_movements
        WHERE movement_type = 'churn' AND account_id = logged.account_id
            AND date_diff('month', report_month, logged.churn_date) = 0
    )
)
SELECT account_id, report_month, previous_mrr AS lost_mrr, CASE
    WHEN bool_or(date_diff('month', report_month, churn_date) = 0) THEN 'flagged_as_reactivation'
    WHEN bool_or(date_diff('month', report_month, churn_date) = -1) THEN 'logged_month_before'
    WHEN bool_or(date_diff('month', report_month, churn_date) = 1) THEN 'logged_month_after'
    ELSE 'no_event'
END AS explanation
FROM mrr_movements LEFT JOIN unaccounted USING (account_id)
WHERE current_mrr = 0 AND NOT has_churn_event AND report_month <= $as_of
GROUP BY 1, 2, 3
