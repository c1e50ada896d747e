-- uses: fct_account_health_scorecard
SELECT * REPLACE ((report_month + INTERVAL 1 MONTH)::DATE AS report_month) FROM fct_account_health_scorecard
