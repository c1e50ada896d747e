-- uses: dim_accounts, fct_subscriptions, fct_churn_events, reporting_mrr_waterfall, reporting_mrr_summary
-- uses: reporting_account_health_summary
-- Every row of every published model as JSON.
SELECT 'stg_accounts' AS model_name, to_json(model) AS record FROM stg_accounts model
UNION ALL SELECT 'stg_subscriptions', to_json(model) FROM stg_subscriptions model
UNION ALL SELECT 'stg_feature_usage', to_json(model) FROM stg_feature_usage model
UNION ALL SELECT 'stg_support_tickets', to_json(model) FROM stg_support_tickets model
UNION ALL SELECT 'stg_churn_events', to_json(model) FROM stg_churn_events model
UNION ALL SELECT 'dim_accounts', to_json(model) FROM dim_accounts model
UNION ALL SELECT 'fct_subscriptions', to_json(model) FROM fct_subscriptions model
UNION ALL SELECT 'fct_feature_usage', to_json(model) FROM fct_feature_usage model
UNION ALL SELECT 'fct_support_tickets', to_json(model) FROM fct_support_tickets model
UNION ALL SELECT 'fct_churn_events', to_json(model) FROM fct_churn_events model
UNION ALL SELECT 'monthly_subscription_spine', to_json(model) FROM monthly_subscription_spine model
UNION ALL SELECT 'fct_account_health_scorecard', to_json(model) FROM fct_account_health_scorecard model
UNION ALL SELECT 'reporting_mrr_waterfall', to_json(model) FROM reporting_mrr_waterfall model
UNION ALL SELECT 'reporting_mrr_summary', to_json(model) FROM reporting_mrr_summary model
UNION ALL SELECT 'reporting_account_health_summary', to_json(model) FROM reporting_account_health_summary model
