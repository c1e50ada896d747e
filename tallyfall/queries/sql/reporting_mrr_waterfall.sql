-- uses: mrr_movements
SELECT report_month, movement_type, count(*) AS account_count, sum(mrr_change)::DECIMAL(18, 2) AS mrr_change
FROM mrr_movements
GROUP BY ALL
