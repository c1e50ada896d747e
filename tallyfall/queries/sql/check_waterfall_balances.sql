-- uses: reporting_mrr_summary
SELECT report_month, beginning_mrr, net_mrr_change, ending_mrr,
    abs(ending_mrr - beginning_mrr - net_mrr_change)::DECIMAL(18, 2) AS discrepancy, discrepancy > 1 AS is_violation
FROM reporting_mrr_summary
WHERE discrepancy IS NOT NULL
