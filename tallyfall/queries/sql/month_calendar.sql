-- uses: paid_subscriptions
SELECT month_start::DATE AS month_start, (row_number() OVER (ORDER BY month_start) - 1)::INT AS month_index
FROM (
    SELECT unnest(generate_series(
        date_trunc('month', min(start_date)), max(ifnull(end_date, $as_of)), INTERVAL 1 MONTH
    )) AS month_start
    FROM paid_subscriptions
)
