-- uses: account_monthly_mrr
SELECT DISTINCT account_id, first_active_month FROM account_monthly_mrr
