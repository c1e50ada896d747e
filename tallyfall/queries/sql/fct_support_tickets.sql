-- uses: stg_support_tickets
SELECT *, date_trunc('month', submitted_at)::DATE AS ticket_month,
    coalesce((
        SELECT arg_min(tier, hours) FROM (VALUES ('fast', 4), ('normal', 24), ('slow', 72)) limits(tier, hours)
        WHERE hours >= resolution_time_hours
    ), 'very_slow') AS resolution_speed_tier
FROM stg_support_tickets
