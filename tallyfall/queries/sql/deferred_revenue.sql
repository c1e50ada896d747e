-- uses: monthly_subscription_spine
WITH bills AS (
    SELECT *, CASE
        WHEN billing_frequency IS DISTINCT FROM 'annual' THEN mrr_amount
        WHEN row_number() OVER (PARTITION BY subscription_id ORDER BY report_month) % 12 = 1 THEN 12 * mrr_amount
        ELSE 0
    END AS bill
    FROM monthly_subscription_spine
    WHERE account_id IS NOT NULL
), entries(report_month, billed, recognised, released) AS (
    SELECT report_month, bill, mrr_amount, 0 FROM bills
    UNION ALL
    SELECT date_trunc('month', end_date)::DATE, 0, 0, sum(bill - mrr_amount)
    FROM bills
    GROUP BY subscription_id, end_date
    UNION ALL
    SELECT unnest(generate_series(min(report_month), $as_of, INTERVAL 1 MONTH))::DATE, 0, 0, 0 FROM bills
), months AS (
    SELECT report_month, sum(billed) AS billed, sum(recognised) AS recognised, sum(released) AS released,
        sum(sum(billed - recognised - released)) OVER (ORDER BY report_month) AS closing_deferred
    FROM entries
    WHERE report_month <= $as_of
    GROUP BY report_month
)
SELECT report_month, lag(closing_deferred, 1, 0) OVER (ORDER BY report_month) AS opening_deferred,
    billed, recognised, released, closing_deferred
FROM months
