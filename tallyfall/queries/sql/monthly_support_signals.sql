-- uses: fct_support_tickets
WITH totals AS (
    SELECT account_id, ticket_month, count(DISTINCT ticket_id) AS tickets,
        (sum(satisfaction_score) * 100)::BIGINT AS rating_hundredths, count(satisfaction_score) AS rated,
        (sum(resolution_time_hours) * 100)::BIGINT AS hour_hundredths, count(resolution_time_hours) AS resolved,
        count(*) FILTER (escalation_flag) AS escalated, count(*) FILTER (satisfaction_score < 3) AS unhappy,
        arg_max(resolution_speed_tier, ifnull(resolution_time_hours::DOUBLE, 'infinity')) AS slowest
    FROM fct_support_tickets
    WHERE account_id IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, ticket_month AS report_month, tickets AS support_tickets_count,
    (sign(rating_hundredths) * ((2 * abs(rating_hundredths) + rated) // (2 * rated)) * 0.01)::DECIMAL(18, 2)
        AS avg_satisfaction_score,
    escalated AS escalation_count, unhappy AS low_satisfaction_tickets,
    (sign(hour_hundredths) * ((abs(hour_hundredths) + 5 * resolved) // (10 * resolved)) * 0.1)::DECIMAL(18, 1)
        AS avg_resolution_hours,
    slowest AS slowest_resolution_tier
FROM totals
