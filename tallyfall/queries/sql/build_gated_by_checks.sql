-- uses: quality_report, build_all_models
WITH RECURSIVE edges AS (
    SELECT model_name, unnest(parents) AS parent
    FROM (
        VALUES ('dim_accounts', ['stg_accounts', 'stg_subscriptions', 'stg_churn_events']),
            ('fct_subscriptions', ['stg_subscriptions', 'stg_accounts']),
            ('fct_feature_usage', ['stg_feature_usage', 'stg_subscriptions']),
            ('fct_support_tickets', ['stg_support_tickets']),
            ('fct_churn_events', ['stg_churn_events', 'stg_accounts']),
            ('monthly_subscription_spine', ['stg_subscriptions']),
            ('fct_account_health_scorecard', ['fct_feature_usage', 'fct_support_tickets']),
            ('reporting_mrr_waterfall', ['monthly_subscription_spine', 'fct_churn_events']),
            ('reporting_mrr_summary', ['reporting_mrr_waterfall', 'monthly_subscription_spine']),
            ('reporting_account_health_summary', ['fct_account_health_scorecard'])
    ) lineage(model_name, parents)
), upstream(model_name, ancestor) AS (
    FROM edges
    UNION SELECT upstream.model_name, parent FROM upstream JOIN edges ON edges.model_name = ancestor
), judged AS (
    SELECT max_failure_pct, model_name, row_count,
        count(*) FILTER (failures * 100 > max_failure_pct * row_count)::INT AS blocking
    FROM (SELECT *, unnest([0, 1]) AS max_failure_pct FROM quality_report JOIN build_all_models USING (model_name))
    GROUP BY ALL
), gated AS (
    SELECT *, EXISTS (
        FROM upstream JOIN judged earlier ON earlier.model_name = ancestor
        WHERE upstream.model_name = own.model_name AND earlier.max_failure_pct = own.max_failure_pct
            AND earlier.blocking > 0
    ) AS skipped
    FROM judged own
)
SELECT max_failure_pct, model_name, if(skipped, 'skipped', if(blocking > 0, 'failed', 'passed')) AS status,
    if(skipped, NULL, blocking) AS blocking_checks, if(skipped, NULL, row_count) AS row_count
FROM gated
