WITH audited AS (
    SELECT DISTINCT event.*,
        EXISTS (
            FROM subscriptions term
            WHERE term.account_id = event.account_id AND upgrade_flag AND churn_date - start_date BETWEEN 0 AND 90
        ) AS had_upgrade,
        EXISTS (
            FROM subscriptions term
            WHERE term.account_id = event.account_id AND downgrade_flag AND churn_date - start_date BETWEEN 0 AND 90
        ) AS had_downgrade,
        EXISTS (
            FROM churn_events other WHERE other.account_id = event.account_id AND other.churn_date < event.churn_date
        ) AS churned_before
    FROM churn_events event
    WHERE account_id IS NOT NULL AND churn_date IS NOT NULL
)
SELECT churn_event_id, account_id, churn_date, had_upgrade, had_downgrade, churned_before,
    had_upgrade = (preceding_upgrade_flag IS TRUE) AND had_downgrade = (preceding_downgrade_flag IS TRUE)
        AND churned_before = (is_reactivation IS TRUE) AS flags_agree
FROM audited
