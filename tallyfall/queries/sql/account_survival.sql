WITH lives AS (
    SELECT ifnull(industry, 'unknown') AS industry, min(churn_date) AS first_churn,
        ((ifnull(min(churn_date), $as_of) - signup_date) // 30)::INT AS tenure_period
    FROM accounts
    LEFT JOIN churn_events event ON event.account_id = accounts.account_id AND churn_date BETWEEN signup_date AND $as_of
    WHERE signup_date <= $as_of
    GROUP BY accounts.account_id, accounts.industry, signup_date
), periods AS (
    SELECT industry, tenure_period,
        (
            SELECT count(*) FROM lives other
            WHERE other.industry = own.industry AND other.tenure_period >= own.tenure_period
        ) AS at_risk,
        count(first_churn) AS churned, count(*) - count(first_churn) AS censored
    FROM lives own
    GROUP BY 1, 2
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY industry ORDER BY tenure_period) AS survival FROM periods
