-- uses: paid_subscriptions
WITH placed AS (
    SELECT DISTINCT ticket.*, (
        SELECT ifnull(plan_tier, 'unknown') FROM paid_subscriptions term
        WHERE term.account_id = ticket.account_id AND start_date <= submitted_at::DATE
            AND submitted_at::DATE < ifnull(end_date, 'infinity')
        ORDER BY start_date DESC, subscription_id
        LIMIT 1
    ) AS tier
    FROM support_tickets ticket
)
SELECT ifnull(tier, 'none') AS plan_tier, ifnull(priority, 'unknown') AS priority, count(*) AS ticket_count,
    count(*) FILTER (escalation_flag) AS escalation_count,
    median(resolution_time_hours::DOUBLE) AS median_resolution_hours,
    avg(first_response_time_minutes) AS avg_first_response_minutes, avg(satisfaction_score) AS avg_satisfaction_score
FROM placed
GROUP BY ALL
