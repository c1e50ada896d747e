SELECT * EXCLUDE (loaded_at) FROM support_tickets
