-- uses: merge_subscriptions
SELECT account_id, count(*) AS active_subscriptions, sum(ifnull(mrr_amount, 0))::DECIMAL(18, 2) AS active_mrr,
    sum(ifnull(seats, 0))::BIGINT AS active_seats
FROM merge_subscriptions
WHERE account_id IS NOT NULL AND end_date IS NULL AND NOT is_trial
GROUP BY ALL
