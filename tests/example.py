"""A small synthetic dataset whose expected reports were calculated by hand."""

from datetime import date

from tests.builders import account, churn, subscription, ticket, usage

AS_OF = date(2024, 6, 15)

TABLES = {
    "accounts": [account(f"acc{number}") for number in range(1, 6)],
    "subscriptions": [
        subscription("sub1", "acc1", "2024-01-10", None, 100, plan_tier="Enterprise"),
        subscription("sub2", "acc1", "2024-02-05", "2024-04-20", 50),
        subscription(
            "sub3",
            "acc2",
            "2024-01-15",
            "2024-03-02",
            200,
            plan_tier="Basic",
            churn_flag=True,
        ),
        subscription("sub4", "acc2", "2024-06-01", None, 80),
        subscription("sub5", "acc3", "2024-01-31", "2024-02-01", 40, plan_tier="Basic"),
        subscription(
            "sub6", "acc4", "2024-02-01", None, 30, is_trial=True, churn_flag=True
        ),
        subscription("sub7", "acc4", "2024-03-03", "2024-03-28", 70),
        subscription("sub8", "acc2", "2024-06-10", None, 20, plan_tier="Enterprise"),
    ],
    "churn_events": [
        churn("chn1", "acc2", "2024-03-02", reason_code="support"),
        churn("chn2", "acc2", "2024-03-09", reason_code="pricing"),
        churn("chn3", "acc3", "2024-02-01", reason_code="budget", is_reactivation=True),
        churn(
            "chn4", "acc1", "2024-04-20", reason_code="features", is_reactivation=None
        ),
    ],
    "feature_usage": [
        usage("use1", "sub1", "2024-01-11", 10, 3),
        usage("use1", "sub1", "2024-01-20", 49, 0),
        usage("use2", "sub3", "2024-03-01", 20, 1),
        usage("use3", "sub1", "2024-02-02", 300, 0),
        usage("use4", "sub99", "2024-02-03", 5, 0),
    ],
    "support_tickets": [
        ticket("tkt1", "acc2", "2024-03-01 09:00", hours=24, rating=2, escalated=True),
        ticket("tkt2", "acc3", "2024-02-10 09:00", hours=4, rating=5),
        ticket("tkt3", "acc4", "2024-02-11 09:00", hours=None),
        ticket("tkt4", "acc2", "2024-03-05 09:00", hours=72),
    ],
}
