-- uses: churn_root_cause, churn_drivers, health_vs_downside
-- uses: early_warning, contraction_insights, expansion_validation
SELECT analysis_name, report_month, count(*) AS row_count, sum(amount)::DECIMAL(18, 2) AS mrr_total,
    avg(score) AS mean_score
FROM (
    SELECT 'churn_root_cause', report_month, NULL, health_score FROM churn_root_cause
    UNION ALL SELECT 'churn_drivers', report_month, NULL, NULL FROM churn_drivers
    UNION ALL SELECT 'health_vs_downside', report_month, total_downside_mrr, avg_health_score FROM health_vs_downside
    UNION ALL SELECT 'early_warning', report_month, mrr, prior_health_score FROM early_warning
    UNION ALL SELECT 'contraction_insights', report_month, contraction_mrr, avg_prior_health_score
    FROM contraction_insights
    UNION ALL SELECT 'expansion_validation', report_month, mrr_change, prior_health_score FROM expansion_validation
) findings(analysis_name, report_month, amount, score)
GROUP BY ALL
