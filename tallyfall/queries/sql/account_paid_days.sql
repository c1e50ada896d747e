-- uses: paid_subscriptions
-- Every day up to the reporting date on which an account has paid subscriptions.
SELECT account_id, day, count(*) AS held, sum(mrr_amount) AS mrr
FROM (
    SELECT *, unnest(range(start_date, least(end_date, $as_of + 1), INTERVAL 1 DAY))::DATE AS day
    FROM paid_subscriptions
    WHERE account_id IS NOT NULL
)
GROUP BY ALL
