-- uses: reporting_account_health_summary, reporting_mrr_summary
SELECT report_month, total_accounts, healthy_accounts, at_risk_accounts, critical_accounts, avg_health_score,
    churn_mrr, contraction_mrr, (churn_mrr + contraction_mrr)::DECIMAL(18, 2) AS total_downside_mrr
FROM reporting_account_health_summary
LEFT JOIN reporting_mrr_summary USING (report_month)
