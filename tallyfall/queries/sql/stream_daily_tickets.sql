SELECT submitted_at::DATE AS ticket_date, ifnull(priority, 'unknown') AS priority,
    count(*) FILTER (in_time) AS ticket_count, count(*) FILTER (in_time AND escalation_flag) AS escalation_count,
    count(*) FILTER (in_time AND satisfaction_score < 3) AS low_satisfaction_tickets,
    count(*) FILTER (NOT in_time) AS late_tickets
FROM (SELECT DISTINCT *, loaded_at <= submitted_at + INTERVAL 168 HOUR AS in_time FROM support_tickets)
GROUP BY ALL
