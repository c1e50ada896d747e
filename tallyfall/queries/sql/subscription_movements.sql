-- uses: mrr_movements
WITH events AS (
    SELECT subscription_id, unnest(['start', 'stop']) AS event_kind, account_id,
        unnest([min(report_month), (max(report_month) + INTERVAL 1 MONTH)::DATE]) AS report_month,
        unnest([mrr_amount, -mrr_amount]) AS mrr_change
    FROM monthly_subscription_spine
    WHERE account_id IS NOT NULL
    GROUP BY subscription_id, account_id, mrr_amount
)
SELECT events.*, ifnull(movement_type, 'retained') AS account_movement_type
FROM events LEFT JOIN mrr_movements USING (account_id, report_month)
WHERE report_month IN (SELECT report_month FROM account_monthly_mrr)
