-- uses: stg_accounts, stg_subscriptions, stg_feature_usage, stg_support_tickets, stg_churn_events
-- Every value of every staged row as text, with its column and the id of its record.
WITH records AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *
    FROM (
        SELECT 'stg_accounts' AS model_name, to_json(staged) AS record FROM stg_accounts staged
        UNION ALL SELECT 'stg_subscriptions', to_json(staged) FROM stg_subscriptions staged
        UNION ALL SELECT 'stg_feature_usage', to_json(staged) FROM stg_feature_usage staged
        UNION ALL SELECT 'stg_support_tickets', to_json(staged) FROM stg_support_tickets staged
        UNION ALL SELECT 'stg_churn_events', to_json(staged) FROM stg_churn_events staged
    )
)
SELECT model_name, row_no, cells[1] AS record_id, unnest(json_keys(record)) AS column_name,
    generate_subscripts(cells, 1)::INT AS column_position, unnest(cells) AS cell
FROM (SELECT *, json_extract_string(record, '$.*') AS cells FROM records)
