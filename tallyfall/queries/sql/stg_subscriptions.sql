SELECT *, end_date IS NULL AND is_trial IS FALSE AS is_active FROM subscriptions
