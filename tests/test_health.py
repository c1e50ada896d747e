import random
from decimal import Decimal
from fractions import Fraction

import pytest

from tallyfall.functions.frames import create_small_dataframe
from tallyfall.operators.churn_analysis import churn_drivers, churn_root_cause
from tallyfall.operators.health import rescale_health_scores, score_health
from tallyfall.queries import churn as churn_queries
from tests import example
from tests.builders import make_models, ticket, usage, values
from tests.test_functions import round_half_up


@pytest.fixture(scope="module")
def models(spark):
    return make_models(spark, example.AS_OF, **example.TABLES)


def test_scorecard(models):
    columns = (
        "account_id",
        "report_month",
        "health_score",
        "health_tier",
        "slowest_resolution_tier",
    )
    assert values(models.fct_account_health_scorecard, *columns) == [
        ("acc1", "2024-01-01", 0.75, "healthy", None),
        ("acc1", "2024-02-01", 2.00, "healthy", None),
        ("acc2", "2024-03-01", 0.31, "critical", "slow"),
        ("acc3", "2024-02-01", 0.53, "at_risk", "fast"),
        ("acc4", "2024-02-01", 0.75, "healthy", "very_slow"),
    ]


def test_rescaling_caps_engagement_and_rewards_top_rating(models):
    rescaled = rescale_health_scores(models.fct_account_health_scorecard).filter(
        "month(report_month) = 2"
    )
    assert values(rescaled, "account_id", "rescaled_score") == [
        ("acc1", 1),
        ("acc3", 1),
        ("acc4", 0.75),
    ]


def test_health_summary(models):
    february_row = values(models.reporting_account_health_summary)[1]
    assert february_row == (
        "2024-02-01",
        3,
        2,
        1,
        0,
        0,
        66.67,
        33.33,
        0,
        1.093,
        0.75,
        0.53,
        2,
    )


def test_churn_root_causes_and_driver_labels(models):
    causes = churn_root_cause(
        models.stg_churn_events, models.fct_account_health_scorecard
    )
    assert values(causes, "churn_event_id", "health_score") == [
        ("chn1", 0.31),
        ("chn2", 0.31),
        ("chn4", None),
    ]
    assert values(churn_drivers(causes), "driver") == [
        "combination",
        "combination",
        "no_signal",
    ]


def test_root_causes_are_sorted_by_month_and_ascending_score(spark, messy_dir):
    rows = churn_queries.churn_root_cause(spark, messy_dir).collect()
    sort_keys = [
        [(row[name] is None, row[name]) for name in ("report_month", "health_score")]
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def reference_health_score(events, usage_count, errors, tickets, rating, escalations):
    if errors == -1 or not (events or tickets):
        return None
    product = (
        Fraction(usage_count, 100 * events) + Fraction(1, 1 + errors) if events else 0
    )
    support = (
        Fraction(50 if rating is None else rating) / 100 + Fraction(1, 1 + escalations)
        if tickets
        else 0
    )
    return round_half_up(
        (
            (3 * product + 2 * support) / 10
            if events and tickets
            else (product + support) / 2
        ),
        2,
    )


def test_scores_match_exact_reference_for_small_and_large_accounts(spark):
    choice = random.Random(5).choice
    signals = []
    for _ in range(5000):
        events = choice([0, 1, 2, 3, 6, 10**10])
        tickets = choice([0, 1, 10**9])
        product = (
            events * choice(range(130)) + choice(range(6)),
            choice([-2, -1, 0, 1, 3, 5, 10**12]),
        )
        support = (
            choice([None, Decimal("2.5"), Decimal("4.33"), Decimal(5)]),
            choice([0, 1, 2, 7, 10**8]),
        )
        signals.append(
            (
                events,
                *(product if events else (0, 0)),
                tickets,
                *(support if tickets else (None, 0)),
            )
        )
    schema = (
        "feature_events bigint, total_usage_count bigint, total_error_count bigint, "
        "support_tickets_count bigint, avg_satisfaction_score decimal(18,2), escalation_count bigint"
    )
    for *signal, score, _ in score_health(
        create_small_dataframe(spark, signals, schema)
    ).collect():
        assert score == reference_health_score(*signal), signal


def test_resolution_speed_tier_upper_bounds_are_inclusive(spark):
    tiers = {
        -1: "fast",
        4: "fast",
        4.01: "normal",
        24: "normal",
        24.01: "slow",
        72: "slow",
        72.01: "very_slow",
    }
    tickets = [
        ticket(str(hours), "a", "2024-01-31 23:59", hours) for hours in (*tiers, None)
    ]
    fact_df = make_models(spark, support_tickets=tickets).fct_support_tickets
    assert dict(values(fact_df, "resolution_time_hours", "resolution_speed_tier")) == {
        **tiers,
        None: "very_slow",
    }


def test_usage_deduplication_is_independent_of_arrival_order(spark):
    versions = [
        usage("u", "s1", None, 1),
        usage("u", "s1", "2024-01-01", 2),
        usage("u", "s2", "2024-01-02", 3),
        usage("u", "s2", "2024-01-02", None),
        usage("u", None, "2024-01-02", 0),
    ]
    for rows in (versions, versions[::-1]):
        assert values(
            make_models(spark, feature_usage=rows).stg_feature_usage, "usage_count"
        ) == [3]
