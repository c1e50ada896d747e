WITH RECURSIVE links AS (
    SELECT subscription_id, account_id, start_date, (
        SELECT min(earlier.subscription_id) FROM subscriptions earlier
        WHERE earlier.account_id = term.account_id AND earlier.end_date = term.start_date
            AND earlier.start_date < term.start_date
    ) AS predecessor_id
    FROM subscriptions term
), chains AS (
    SELECT subscription_id, account_id, predecessor_id, subscription_id AS root_id, 0 AS depth,
        start_date AS chain_start_date
    FROM links
    WHERE predecessor_id IS NULL
    UNION ALL
    SELECT links.subscription_id, links.account_id, links.predecessor_id, root_id, depth + 1, chain_start_date
    FROM chains JOIN links ON links.predecessor_id = chains.subscription_id
)
FROM chains
