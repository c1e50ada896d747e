"""Randomly generated test tables that cover the edge cases the source schemas allow.

Values come from small pools, so ties and collisions are common. Any optional value may be null, the data is skewed
so that one account and one subscription hold a third of the rows, and some months mid-history have no revenue.
"""

import random
from datetime import date, datetime, time, timedelta

from tallyfall.sources.schemas import RECORD_COLUMNS

TIERS = ["Basic", "Pro", "Enterprise", "pro", "", "unknown", "none"]
TEXTS = [
    "too dear",
    "",
    " ",
    "NULL",
    'a "b", c\\',
    "one\r\ntwo\n",
    " padded ",
    "高すぎます",
    "😀",
    "～",
]
AMOUNTS = ["10", "10", "25.50", "99.99", "1000", "0", "-5"]
INT32_MAX = 2**31 - 1


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    return _MessyDataGenerator(seed).tables()


class _MessyDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.account_ids = [
            "big",
            "",
            "a",
            "A",
            "a ",
            "😀",
            "～",
            *(f"acc{n}" for n in range(12)),
        ]
        self.subscription_ids = [
            "busy",
            "",
            "😀",
            "～",
            *(f"sub{n}" for n in range(110)),
        ]
        month_starts = [
            date(2024 + month // 12, month % 12 + 1, 1) for month in range(8, 29)
        ]
        self.days = sorted(
            start + timedelta(days=offset)
            for start in month_starts
            for offset in (-1, 0, 14, 15)
        )

    def tables(self) -> dict[str, list[dict]]:
        early_subscriptions = [
            self.subscription(f"early{n}") | self.early_term() for n in range(4)
        ]
        subscriptions = [
            *map(self.subscription, self.subscription_ids),
            *early_subscriptions,
        ]
        return {
            "accounts": [*map(self.account, self.account_ids), self.account("idle")],
            "subscriptions": subscriptions,
            "feature_usage": self.with_copies(
                [row for n in range(400) for row in self.usage_versions(n)]
            ),
            "support_tickets": self.with_copies([*map(self.ticket, range(250))]),
            "churn_events": self.with_copies([*map(self.churn_event, range(120))]),
            "subscription_updates": self.with_copies(
                [self.update(n, subscriptions) for n in range(300)]
            ),
        }

    def pick(self, pool):
        return None if self.random.random() < 0.08 else self.random.choice(pool)

    def flag(self, probability: float = 0.3):
        return self.pick([self.random.random() < probability])

    def parent(self, ids: list[str]):
        return ids[0] if self.random.random() < 1 / 3 else self.pick([*ids, "missing"])

    def moment(self, day: date) -> datetime:
        time_of_day = self.random.choice(
            [time(0), time(9, 0, 1), time(9, 30), time(10), time(23, 59, 59, 999999)]
        )
        return datetime.combine(day, time_of_day)

    def arrival(self, event_time: datetime) -> datetime:
        return event_time + timedelta(
            hours=self.random.choice([-30, 0, 5, 168, 168.001, 2000])
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = [
            *rows,
            *self.random.sample(rows, len(rows) // 10),
            *[rows[0]] * (len(rows) // 2),
        ]
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def account(self, account_id: str) -> dict:
        return {
            "account_id": account_id,
            "account_name": self.pick(TEXTS),
            "industry": self.pick(
                ["FinTech", "EdTech", "fintech", "", "unknown", "all"]
            ),
            "country": self.pick(["US", "NA", ""]),
            "signup_date": self.pick(self.days),
            "referral_source": self.pick(["ads", "partner"]),
            "plan_tier": self.pick(TIERS),
            "seats": self.pick([1, 5]),
            "is_trial": self.flag(),
            "churn_flag": self.flag(),
        }

    def early_term(self) -> dict:
        start = date(2015, self.random.randint(1, 3), 10)
        return {
            "start_date": start,
            "end_date": date(2015, 6, 1),
            "is_trial": False,
            "mrr_amount": "7",
        }

    def subscription(self, subscription_id: str) -> dict:
        start_index = self.random.randrange(len(self.days))
        end_index = min(
            max(start_index + self.random.randint(-2, 16), 0), len(self.days) - 1
        )
        return {
            "subscription_id": subscription_id,
            "account_id": self.parent(self.account_ids),
            "start_date": self.pick([self.days[start_index]]),
            "end_date": self.pick([self.days[end_index]] * 5 + [None]),
            "plan_tier": self.pick(TIERS),
            "seats": self.pick([1, 1, 2, 3, 0, -1, INT32_MAX]),
            "mrr_amount": self.pick(AMOUNTS),
            "arr_amount": self.pick(AMOUNTS),
            "is_trial": self.flag(0.15),
            "upgrade_flag": self.flag(),
            "downgrade_flag": self.flag(),
            "churn_flag": self.flag(),
            "billing_frequency": self.pick(["monthly", "annual", "Annual"]),
            "auto_renew_flag": self.flag(),
        }

    def usage(self, index: int) -> dict:
        return {
            "usage_id": f"use{index}",
            "subscription_id": self.parent(self.subscription_ids),
            "usage_date": self.pick(self.days),
            "feature_name": self.pick(["search", "Search", "export", "unknown", ""]),
            "usage_count": self.pick([0, 1, 9, 49, 51, 120, 300, -7] * 5 + [INT32_MAX]),
            "usage_duration_secs": self.pick([0, 1, 2, 59, 3601, -1, -2, INT32_MAX]),
            "error_count": self.pick([0, 0, 0, 1, 3, -1, -2] * 5 + [INT32_MAX]),
            "is_beta_feature": self.flag(),
            "loaded_at": self.moment(self.random.choice(self.days)),
        }

    def usage_versions(self, index: int) -> list[dict]:
        versions = [self.usage(index)]
        while self.random.random() < 0.4:
            variant = self.usage(index)
            column = self.random.choice(list(RECORD_COLUMNS["feature_usage"]))
            versions.append(
                versions[0]
                | {column: variant[column], "loaded_at": variant["loaded_at"]}
            )
        return versions

    def ticket(self, index: int) -> dict:
        submitted_at = self.moment(self.random.choice(self.days))
        return {
            "ticket_id": f"ticket{index}",
            "account_id": self.parent(self.account_ids),
            "submitted_at": submitted_at,
            "closed_at": self.pick([submitted_at + timedelta(hours=3)]),
            "resolution_time_hours": self.pick(
                ["-1.05", "0", "0.05", "4", "4.01", "24", "72", "72.01"]
            ),
            "priority": self.pick(["low", "urgent", "Low", "", "unknown"]),
            "first_response_time_minutes": self.pick([0, 7, INT32_MAX]),
            "satisfaction_score": self.pick(
                ["1", "2.9", "3", "4.5", "5", "-3", "99.9", None]
            ),
            "escalation_flag": self.flag(),
            "loaded_at": self.arrival(submitted_at),
        }

    def churn_event(self, index: int) -> dict:
        churn_date = self.random.choice(self.days)
        return {
            "churn_event_id": f"churn{index}",
            "account_id": self.parent(self.account_ids),
            "churn_date": self.pick([churn_date]),
            "reason_code": self.pick(
                ["pricing", "support", " Support", "", "all", "unknown", "😀", "～"]
            ),
            "refund_amount_usd": self.pick(AMOUNTS),
            "preceding_upgrade_flag": self.flag(),
            "preceding_downgrade_flag": self.flag(),
            "is_reactivation": self.flag(0.2),
            "feedback_text": self.pick(TEXTS),
            "loaded_at": self.arrival(self.moment(churn_date)),
        }

    def update(self, update_id: int, subscriptions: list[dict]) -> dict:
        state = (
            subscriptions[0]
            if update_id % 3 == 0
            else self.random.choice(subscriptions[::2])
        )
        if self.random.random() < 0.1:
            state = self.subscription(f"new{self.random.randrange(12)}")
        variant = self.subscription(state["subscription_id"])
        changed_columns = self.random.sample(
            list(variant), self.random.choice([0, 2, 5])
        )
        updated_at = self.moment(self.random.choice(self.days[-24:]))
        metadata = {
            "update_id": update_id,
            "updated_at": updated_at,
            "loaded_at": self.arrival(updated_at),
        }
        return (
            state | {column: variant[column] for column in changed_columns} | metadata
        )
