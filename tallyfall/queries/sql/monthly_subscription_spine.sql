-- uses: paid_subscriptions, month_calendar
SELECT subscription_id, account_id, month_start AS report_month, plan_tier, seats, mrr_amount,
    start_date, end_date, upgrade_flag, downgrade_flag, churn_flag, billing_frequency
FROM paid_subscriptions
JOIN month_calendar ON last_day(month_start) BETWEEN start_date AND ifnull(end_date - 1, last_day($as_of))
