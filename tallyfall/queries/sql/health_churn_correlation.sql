-- uses: fct_account_health_scorecard, churn_months
WITH signals AS (
    FROM (
        -- The blank row keeps every signal and lead in the result, even without observations.
        SELECT *, unnest([0, 1, 2, 3]) AS lead_months
        FROM (FROM fct_account_health_scorecard UNION ALL BY NAME SELECT NULL AS account_id)
    )
    UNPIVOT INCLUDE NULLS (signal FOR signal_name IN (
        health_score, total_usage_count, total_error_count, support_tickets_count, avg_satisfaction_score,
        escalation_count
    ))
), observed AS (
    SELECT signal_name, lead_months, signal, CASE
        WHEN signal IS NOT NULL AND signals.report_month + to_months(lead_months) < date_trunc('month', $as_of)
        THEN (event_count IS NOT NULL)::INT
    END AS outcome
    FROM signals
    LEFT JOIN churn_months event
        ON event.account_id = signals.account_id AND event.report_month = signals.report_month + to_months(lead_months)
)
SELECT signal_name, lead_months, count(outcome) AS observations, count(*) FILTER (outcome = 1) AS churned,
    nullif(corr(signal, outcome), 'nan'::DOUBLE) AS correlation
FROM observed
GROUP BY ALL
