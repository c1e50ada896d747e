-- uses: paid_subscriptions
WITH trials AS (
    SELECT account_id, min(start_date) AS began FROM subscriptions WHERE is_trial AND account_id IS NOT NULL GROUP BY 1
), waits AS (
    SELECT account_id, began, min(start_date - began) AS days
    FROM trials LEFT JOIN paid_subscriptions USING (account_id)
    GROUP BY ALL
)
SELECT date_trunc('month', began)::DATE AS trial_month, ifnull(referral_source, 'unknown') AS referral_source,
    count(*) AS trial_accounts, count(*) FILTER (days <= 60) AS converted_accounts,
    converted_accounts / trial_accounts AS conversion_rate, median(days) FILTER (days <= 60) AS median_days_to_convert
FROM waits LEFT JOIN accounts USING (account_id)
WHERE (days < 0) IS NOT TRUE AND began + 60 <= $as_of
GROUP BY 1, 2
