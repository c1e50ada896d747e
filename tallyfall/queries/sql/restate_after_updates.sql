-- uses: reporting_mrr_waterfall, incremental_spine
WITH levels AS (
    SELECT account_id, report_month, sum(mrr_amount) AS mrr
    FROM incremental_spine
    WHERE account_id IS NOT NULL AND report_month <= $as_of
    GROUP BY ALL
), changes AS (
    SELECT account_id, report_month, earlier, ifnull(mrr, 0) - ifnull(earlier, 0) AS change,
        report_month = min(report_month) OVER (PARTITION BY account_id) AS is_first
    FROM levels
    FULL JOIN (SELECT account_id, (report_month + INTERVAL 1 MONTH)::DATE AS report_month, mrr AS earlier FROM levels)
        USING (account_id, report_month)
), restated AS (
    SELECT report_month, CASE
        WHEN change < 0 THEN if(event_count IS NULL, 'contraction', 'churn')
        WHEN earlier IS NULL THEN if(is_first, 'new', 'reactivation')
        ELSE 'expansion'
    END AS movement_type, count(*) AS movers, sum(change) AS amount
    FROM changes LEFT JOIN churn_months USING (account_id, report_month)
    WHERE change <> 0 AND report_month IN (SELECT report_month FROM levels)
    GROUP BY ALL
)
SELECT report_month, movement_type,
    ifnull(account_count, 0) AS old_account_count, ifnull(movers, 0) AS new_account_count,
    ifnull(mrr_change, 0) AS old_mrr_change, ifnull(amount, 0)::DECIMAL(18, 2) AS new_mrr_change,
    (new_mrr_change - old_mrr_change)::DECIMAL(18, 2) AS mrr_difference
FROM reporting_mrr_waterfall FULL JOIN restated USING (report_month, movement_type)
WHERE report_month <= $as_of
