-- uses: model_rows
SELECT model_name, layer, if(layer = 'staging', 'view', 'table') AS materialization, count(record) AS row_count,
    column_count
FROM (
    VALUES ('stg_accounts', 'staging', 10), ('stg_subscriptions', 'staging', 15), ('stg_feature_usage', 'staging', 8),
        ('stg_support_tickets', 'staging', 9), ('stg_churn_events', 'staging', 9),
        ('dim_accounts', 'transform', 24), ('fct_subscriptions', 'transform', 19),
        ('fct_feature_usage', 'transform', 10), ('fct_support_tickets', 'transform', 11),
        ('fct_churn_events', 'transform', 14), ('monthly_subscription_spine', 'transform', 12),
        ('fct_account_health_scorecard', 'transform', 15),
        ('reporting_mrr_waterfall', 'reporting', 4), ('reporting_mrr_summary', 'reporting', 17),
        ('reporting_account_health_summary', 'reporting', 13)
) published(model_name, layer, column_count)
LEFT JOIN model_rows USING (model_name)
GROUP BY ALL
