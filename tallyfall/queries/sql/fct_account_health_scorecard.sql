-- uses: monthly_usage_signals, monthly_support_signals
-- The score in hundredths is the single fraction n / d of f events, u uses, a = 1 + errors,
-- b = 1 + escalations and c, the mean rating in hundredths.
WITH signals AS (
    SELECT account_id, report_month,
        ifnull(feature_events, 0) AS feature_events, ifnull(total_usage_count, 0) AS total_usage_count,
        ifnull(total_error_count, 0) AS total_error_count, ifnull(beta_feature_events, 0) AS beta_feature_events,
        ifnull(total_usage_duration_mins, 0) AS total_usage_duration_mins,
        ifnull(support_tickets_count, 0) AS support_tickets_count, avg_satisfaction_score,
        ifnull(escalation_count, 0) AS escalation_count,
        ifnull(low_satisfaction_tickets, 0) AS low_satisfaction_tickets,
        avg_resolution_hours, slowest_resolution_tier
    FROM monthly_usage_signals FULL JOIN monthly_support_signals USING (account_id, report_month)
), fractions AS (
    SELECT *, feature_events::HUGEINT AS f, total_usage_count::HUGEINT AS u, 1 + total_error_count::HUGEINT AS a,
        1 + escalation_count::HUGEINT AS b, ifnull((avg_satisfaction_score * 100)::HUGEINT, 5000) AS c,
        CASE
            WHEN f = 0 THEN c * b + 10000
            WHEN support_tickets_count = 0 THEN u * a + 100 * f
            ELSE 150 * u * a * b + 15000 * f * b + c * f * a * b + 10000 * f * a
        END AS n,
        CASE WHEN f = 0 THEN 200 * b WHEN support_tickets_count = 0 THEN 2 * f * a ELSE 500 * f * a * b END AS d
    FROM signals
)
SELECT * EXCLUDE (f, u, a, b, c, n, d),
    ((sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // nullif(2 * abs(d), 0)))::BIGINT * 0.01)::DECIMAL(18, 2)
        AS health_score,
    CASE
        WHEN health_score IS NULL THEN 'no_activity'
        WHEN health_score < 0.50 THEN 'critical'
        WHEN health_score < 0.75 THEN 'at_risk'
        ELSE 'healthy'
    END AS health_tier
FROM fractions
