-- uses: fct_account_health_scorecard
-- The terms are u / f, 1 / a, c / 500 and 1 / b. Each usage term weighs w percent, each other one 50 - w.
WITH terms AS (
    SELECT *, 100 * greatest(feature_events, 1)::HUGEINT AS f, least(greatest(total_usage_count, 0), f) AS u,
        1 + greatest(total_error_count, 0)::HUGEINT AS a, 1 + escalation_count::HUGEINT AS b,
        ifnull((avg_satisfaction_score * 100)::HUGEINT, 250) AS c,
        if(feature_events = 0, 0, if(support_tickets_count = 0, 50, 30)) AS w,
        w * (u * a + f) * 500 * b + (50 - w) * (c * b + 500) * f * a AS n, 500 * f * a * b AS d
    FROM fct_account_health_scorecard
    WHERE report_month IS NOT NULL
)
SELECT account_id, report_month, health_score, health_tier,
    u / f AS engagement, 1 / a AS reliability, c / 500 AS satisfaction, 1 / b AS calm,
    ((sign(n) * ((2 * abs(n) + d) // (2 * d)))::BIGINT * 0.01)::DECIMAL(18, 2) AS rescaled_score,
    ['critical', 'at_risk', 'healthy'][1 + (rescaled_score >= 0.50)::INT + (rescaled_score >= 0.75)::INT]
        AS rescaled_tier
FROM terms
