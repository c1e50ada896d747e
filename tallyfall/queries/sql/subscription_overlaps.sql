-- uses: account_paid_days
SELECT account_id, count(*)::INT AS covered_days, (count(*) FILTER (held > 1))::INT AS overlap_days,
    max(held) AS peak_subscriptions, first(day ORDER BY held DESC, day) AS first_peak_date
FROM account_paid_days
GROUP BY ALL
