-- uses: paying_months
WITH RECURSIVE moves AS (
    SELECT this.health_tier AS origin, ifnull(next.health_tier, 'lapsed') AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY this.health_tier) AS chance
    FROM paying_months this
    LEFT JOIN paying_months next
        ON next.account_id = this.account_id AND next.report_month = this.report_month + INTERVAL 1 MONTH
    WHERE this.report_month + INTERVAL 2 MONTH <= $as_of
    GROUP BY 1, 2
), walk(start_tier, months_ahead, state, p) AS (
    SELECT origin, 1, target, chance FROM moves
    UNION ALL
    SELECT start_tier, months_ahead + 1, ifnull(target, state), sum(p * ifnull(chance, 1))
    FROM walk LEFT JOIN moves ON origin = state
    WHERE months_ahead < 24
    GROUP BY ALL
)
SELECT start_tier, months_ahead, sum(if(state = 'healthy', p, 0)) AS p_healthy,
    sum(if(state = 'at_risk', p, 0)) AS p_at_risk, sum(if(state = 'critical', p, 0)) AS p_critical,
    sum(if(state = 'no_activity', p, 0)) AS p_no_activity, sum(if(state = 'lapsed', p, 0)) AS p_lapsed
FROM walk
GROUP BY ALL
