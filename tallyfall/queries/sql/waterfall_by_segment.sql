-- uses: mrr_movements
SELECT dimension, ifnull(label, 'unknown') AS segment, report_month, movement_type, count(*) AS account_count,
    sum(mrr_change)::DECIMAL(18, 2) AS mrr_change
FROM (
    SELECT *, unnest(['industry', 'country', 'referral_source', 'initial_plan_tier']) AS dimension,
        unnest([industry, country, referral_source, plan_tier]) AS label
    FROM mrr_movements LEFT JOIN accounts USING (account_id)
)
GROUP BY ALL
