-- uses: account_paid_days
WITH terms AS (
    FROM paid_subscriptions WHERE account_id IS NOT NULL AND start_date < ifnull(end_date, 'infinity')
), days AS (
    SELECT unnest(generate_series(min(start_date), $as_of, INTERVAL 1 DAY))::DATE AS report_date FROM terms
)
SELECT report_date, ifnull(sum(mrr), 0)::DECIMAL(18, 2) AS mrr, count(account_id) AS paying_accounts,
    (SELECT ifnull(sum(mrr_amount), 0) FROM terms WHERE start_date = report_date)::DECIMAL(18, 2) AS started_mrr,
    (SELECT ifnull(sum(mrr_amount), 0) FROM terms WHERE end_date = report_date)::DECIMAL(18, 2) AS ended_mrr
FROM days LEFT JOIN account_paid_days ON day = report_date
GROUP BY report_date
