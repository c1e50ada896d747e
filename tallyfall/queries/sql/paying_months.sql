-- uses: fct_account_health_scorecard, mrr_movements
-- Every month in which an account pays, with its health tier and the movement of the month after.
SELECT account_id, report_month, mrr, ifnull(health_tier, 'no_activity') AS health_tier,
    movement_type AS next_movement, mrr_change AS next_change
FROM account_monthly_mrr
LEFT JOIN fct_account_health_scorecard USING (account_id, report_month)
LEFT JOIN (SELECT * REPLACE ((report_month - INTERVAL 1 MONTH)::DATE AS report_month) FROM mrr_movements)
    USING (account_id, report_month)
