SELECT * RENAME (plan_tier AS initial_plan_tier, seats AS initial_seats) FROM accounts
