-- uses: reporting_mrr_summary
SELECT report_month, -churn_mrr AS churned_mrr, avg(-churn_mrr) OVER () AS mean_mrr,
    stddev_samp(churn_mrr) OVER () AS stddev_mrr, (churned_mrr > mean_mrr + 2 * stddev_mrr) IS TRUE AS is_anomaly
FROM reporting_mrr_summary
