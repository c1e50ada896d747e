-- uses: mrr_movements
WITH falls AS (
    SELECT *, EXISTS (
        FROM churn_events event
        WHERE event.account_id = fall.account_id AND date_trunc('month', churn_date) = report_month
            AND is_reactivation IS NOT TRUE AND loaded_at < report_month + INTERVAL 1 MONTH
    ) AS at_close
    FROM mrr_movements fall
    WHERE mrr_change < 0
)
SELECT report_month,
    sum(if(at_close, mrr_change, 0))::DECIMAL(18, 2) AS churn_mrr_at_close,
    sum(if(at_close, 0, mrr_change))::DECIMAL(18, 2) AS contraction_mrr_at_close,
    sum(if(has_churn_event, mrr_change, 0))::DECIMAL(18, 2) AS churn_mrr_final,
    sum(if(has_churn_event, 0, mrr_change))::DECIMAL(18, 2) AS contraction_mrr_final,
    count(*) FILTER (at_close <> has_churn_event) AS reclassified_accounts
FROM falls
GROUP BY ALL
