FROM subscriptions WHERE NOT is_trial AND mrr_amount > 0
