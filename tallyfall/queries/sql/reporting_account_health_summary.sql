-- uses: fct_account_health_scorecard
WITH months AS (
    SELECT report_month, count(*) AS n, histogram(health_tier) AS tiers,
        list((health_score * 100)::BIGINT ORDER BY health_score) AS hundredths
    FROM fct_account_health_scorecard
    WHERE health_tier <> 'no_activity'
    GROUP BY ALL
)
SELECT report_month, n AS total_accounts,
    ifnull(tiers['healthy'], 0)::BIGINT AS healthy_accounts,
    ifnull(tiers['at_risk'], 0)::BIGINT AS at_risk_accounts,
    ifnull(tiers['critical'], 0)::BIGINT AS critical_accounts,
    0::BIGINT AS no_activity_accounts,
    ((20000 * healthy_accounts + n) // (2 * n) * 0.01)::DECIMAL(18, 2) AS pct_healthy,
    ((20000 * at_risk_accounts + n) // (2 * n) * 0.01)::DECIMAL(18, 2) AS pct_at_risk,
    ((20000 * critical_accounts + n) // (2 * n) * 0.01)::DECIMAL(18, 2) AS pct_critical,
    ((sign(list_sum(hundredths)) * ((20 * abs(list_sum(hundredths)) + n) // (2 * n)))::BIGINT * 0.001)
        ::DECIMAL(18, 3) AS avg_health_score,
    ((hundredths[(n + 1) // 2] + hundredths[n // 2 + 1]) * 0.005)::DECIMAL(18, 3) AS median_health_score,
    (hundredths[1] * 0.01)::DECIMAL(18, 3) AS min_health_score,
    (hundredths[n] * 0.01)::DECIMAL(18, 3) AS max_health_score
FROM months
