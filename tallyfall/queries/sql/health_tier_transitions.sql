-- uses: prior_month_health
SELECT *, account_count / sum(account_count) OVER (PARTITION BY report_month, from_tier) AS transition_share
FROM (
    SELECT report_month, ifnull(earlier.health_tier, 'no_activity') AS from_tier,
        ifnull(later.health_tier, 'no_activity') AS to_tier, count(*) AS account_count
    FROM prior_month_health earlier FULL JOIN fct_account_health_scorecard later USING (account_id, report_month)
    WHERE report_month <= $as_of
    GROUP BY ALL
)
