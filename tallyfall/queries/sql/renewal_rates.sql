-- uses: paid_subscriptions
WITH terms AS (
    FROM paid_subscriptions WHERE account_id IS NOT NULL AND start_date < ifnull(end_date, DATE 'infinity')
), ended AS (
    SELECT account_id, end_date AS day, sum(mrr_amount) AS due FROM terms WHERE end_date <= $as_of GROUP BY ALL
), begun AS (
    SELECT account_id, start_date AS day, sum(mrr_amount) AS started FROM terms GROUP BY ALL
)
SELECT date_trunc('month', day)::DATE AS report_month,
    count(*) AS renewals_due, count(started) AS renewals_won, sum(due) AS due_mrr,
    sum(least(due, ifnull(started, 0))) AS renewed_mrr, sum(ifnull(started, 0)) - renewed_mrr AS uplift_mrr,
    renewed_mrr / due_mrr AS renewal_rate
FROM ended LEFT JOIN begun USING (account_id, day)
GROUP BY 1
