-- uses: mrr_period_over_period, monthly_ending_mrr
WITH rates AS (
    SELECT month.report_month, active_accounts, ending_mrr / active_accounts AS mrr_per_account,
        count(*) FILTER (current_mrr = 0) / (
            SELECT sum(earlier.active_accounts) FROM monthly_ending_mrr earlier
            WHERE date_diff('month', earlier.report_month, month.report_month) BETWEEN 1 AND 12
        ) AS lapse_rate,
        sum(greatest(mrr_change, 0)) / sum(-mrr_change) FILTER (mrr_change < 0) AS quick_ratio
    FROM monthly_ending_mrr month
    JOIN mrr_period_over_period change
        ON date_diff('month', change.report_month, month.report_month) BETWEEN 0 AND 11
    WHERE month.report_month <= $as_of
    GROUP BY month.report_month, active_accounts, ending_mrr
)
SELECT *, mrr_per_account / nullif(lapse_rate, 0) AS lifetime_value FROM rates
