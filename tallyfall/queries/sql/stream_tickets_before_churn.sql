SELECT churn_event_id, event.account_id, churn_date, count(ticket_id) AS ticket_count,
    count(*) FILTER (escalation_flag) AS escalation_count, min(satisfaction_score) AS lowest_satisfaction,
    max(submitted_at) AS last_submitted_at
FROM (SELECT DISTINCT * FROM churn_events) event
LEFT JOIN (SELECT DISTINCT * FROM support_tickets) ticket
    ON ticket.account_id = event.account_id AND submitted_at::DATE BETWEEN churn_date - 30 AND churn_date
WHERE event.account_id IS NOT NULL AND churn_date IS NOT NULL AND is_reactivation IS NOT TRUE
GROUP BY ALL
