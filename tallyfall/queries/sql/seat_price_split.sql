-- uses: monthly_subscription_spine
WITH levels AS (
    SELECT account_id, report_month, (sum(mrr_amount) * 100)::HUGEINT AS cents,
        sum(greatest(seats, 0)) AS seats, bool_and((seats > 0) IS TRUE) AS is_sized
    FROM monthly_subscription_spine
    WHERE report_month <= $as_of
    GROUP BY 1, 2
), changes AS (
    SELECT later.report_month, later.cents - earlier.cents AS change, later.seats - earlier.seats AS added,
        if(later.is_sized AND earlier.is_sized,
            sign(added) * ((2 * abs(added) * earlier.cents + earlier.seats) // (2 * earlier.seats)), NULL) AS by_seats
    FROM levels earlier
    JOIN levels later
        ON later.account_id = earlier.account_id AND later.report_month = earlier.report_month + INTERVAL 1 MONTH
    WHERE change <> 0 OR added <> 0
)
SELECT report_month, count(*) AS account_count, (sum(change)::BIGINT * 0.01)::DECIMAL(18, 2) AS mrr_change,
    (sum(ifnull(by_seats, 0))::BIGINT * 0.01)::DECIMAL(18, 2) AS seat_effect,
    (sum(ifnull(change - by_seats, 0))::BIGINT * 0.01)::DECIMAL(18, 2) AS price_effect,
    (mrr_change - seat_effect - price_effect)::DECIMAL(18, 2) AS unattributed
FROM changes
GROUP BY report_month
