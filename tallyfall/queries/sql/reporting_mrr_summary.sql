-- uses: mrr_movements, monthly_ending_mrr
WITH by_type AS (
    FROM (SELECT report_month, movement_type, mrr_change FROM mrr_movements)
    PIVOT (
        sum(mrr_change) AS mrr, count(*) AS accounts
        FOR movement_type IN ('new', 'expansion', 'reactivation', 'contraction', 'churn')
    )
), balanced AS (
    SELECT report_month, active_accounts, lag(ending_mrr) OVER (ORDER BY report_month) AS beginning_mrr,
        ifnull(COLUMNS(['new_mrr', 'expansion_mrr', 'reactivation_mrr', 'contraction_mrr', 'churn_mrr']), 0)
            ::DECIMAL(18, 2) AS '\0',
        list_sum([new_mrr, expansion_mrr, reactivation_mrr, contraction_mrr, churn_mrr])::DECIMAL(18, 2)
            AS net_mrr_change,
        ending_mrr, new_accounts, expansion_accounts, reactivation_accounts, contraction_accounts, churn_accounts
    FROM by_type JOIN monthly_ending_mrr USING (report_month)
)
SELECT balanced.*,
    ((sign(net) * ((20000 * abs(net) + base) // (2 * base)))::BIGINT * 0.01)::DECIMAL(18, 2)
        AS net_mrr_growth_rate_pct,
    (((20000 * lost + base) // (2 * base))::BIGINT * 0.01)::DECIMAL(18, 2) AS gross_mrr_churn_rate_pct
FROM balanced, LATERAL (
    SELECT (beginning_mrr * 100)::HUGEINT, (net_mrr_change * 100)::HUGEINT, (-churn_mrr * 100)::HUGEINT
) cents(base, net, lost)
