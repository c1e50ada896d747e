-- uses: mrr_movements
SELECT report_month, movement_type,
    (row_number() OVER (bucket ORDER BY abs(mrr_change) DESC, account_id))::INT AS mover_rank,
    account_id, account_name, mrr_change, mrr_change / sum(mrr_change) OVER bucket AS bucket_share
FROM mrr_movements LEFT JOIN accounts USING (account_id)
WINDOW bucket AS (PARTITION BY report_month, movement_type)
QUALIFY mover_rank <= 10
