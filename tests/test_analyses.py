"""Tests for the analysis operators, using small datasets and hand-calculated expected values."""

from datetime import date

import pytest

from tallyfall.operators import (
    billing,
    churn_analysis,
    drilldowns,
    growth,
    history,
    leading_signs,
    monitoring,
    restatements,
    retention,
)
from tallyfall.operators.date_ranges import find_date_violations
from tests.builders import (
    account,
    churn,
    make_source_df,
    make_models,
    subscription,
    ticket,
    update,
    usage,
    values,
)

AS_OF_MAY = date(2024, 5, 15)
BASELINE_SUBSCRIPTION = subscription("steady", "steady", "2024-01-01", mrr_amount=10)


@pytest.fixture(scope="module")
def story(spark):
    """Account a has MRR of 100, 100, 150, 150 and churns in May; its health is critical (0.25) in January and February.

    Account b has MRR of 80 in February and 60 from March, with one unrated ticket in February (health score 0.75).
    """
    return make_models(
        spark,
        AS_OF_MAY,
        subscriptions=[
            BASELINE_SUBSCRIPTION,
            subscription("a1", "a", "2024-01-05", "2024-05-02"),
            subscription("a2", "a", "2024-03-05", "2024-05-02", 50),
            subscription("b1", "b", "2024-02-10", "2024-03-10", 80),
            subscription("b2", "b", "2024-03-10", None, 60),
        ],
        feature_usage=[
            usage(day, "a1", day, usage_count=0, error_count=1)
            for day in ("2024-01-09", "2024-02-09")
        ]
        + [usage("april", "steady", "2024-04-09", usage_count=100)],
        support_tickets=[ticket("t", "b", "2024-02-20 09:00")],
        churn_events=[churn("c", "a", "2024-05-02")],
    )


def test_compares_monthly_health_to_lost_mrr(story):
    result = churn_analysis.compare_health_to_lost_mrr(
        story.reporting_account_health_summary, story.reporting_mrr_waterfall
    )
    assert values(result) == [
        ("2024-01-01", 1, 0, 0, 1, 0.25, 0, 0, 0),
        ("2024-02-01", 2, 1, 0, 1, 0.5, 0, 0, 0),
        ("2024-04-01", 1, 1, 0, 0, 1, None, None, None),
    ]


def test_early_warning_counts_consecutive_critical_months(story):
    result = leading_signs.early_warning(
        story.account_monthly_mrr, story.fct_account_health_scorecard
    )
    assert values(result) == [
        ("a", "2024-02-01", 100, 0.25, 1),
        ("a", "2024-03-01", 150, 0.25, 2),
    ]


def test_contractions_use_previous_month_health(story):
    result = leading_signs.contraction_insights(
        story.mrr_movements, story.fct_account_health_scorecard
    )
    assert values(result) == [("2024-03-01", "healthy", 1, -20, 1, 0.75)]


def test_expansion_after_critical_month_reports_subsequent_churn(story):
    result = leading_signs.expansion_validation(
        story.mrr_movements, story.fct_account_health_scorecard
    )
    assert values(result) == [("a", "2024-03-01", 100, 150, 50, 0.25, "2024-05-01")]


def test_cohort_retention_starts_from_first_paid_month(story):
    result = retention.compute_cohort_retention(story.paid_terms, AS_OF_MAY).filter(
        "months_since in (0, 2, 4)"
    )
    assert values(result) == [
        ("2024-01-01", 0, 2, 2, 110, 1, 1),
        ("2024-01-01", 2, 2, 2, 160, 1, 160 / 110),
        ("2024-01-01", 4, 2, 1, 10, 0.5, 10 / 110),
        ("2024-02-01", 0, 1, 1, 80, 1, 1),
        ("2024-02-01", 2, 1, 1, 60, 1, 0.75),
    ]


def test_gross_retention_excludes_expansion(story):
    assert values(
        retention.compute_revenue_retention(
            story.account_monthly_mrr, AS_OF_MAY, months=3
        )
    ) == [
        ("2024-04-01", 2, 2, 110, 160, 110, 160 / 110, 1),
        ("2024-05-01", 3, 2, 190, 70, 70, 70 / 190, 70 / 190),
    ]


def test_unit_economics(story):
    may_row = values(
        growth.compute_unit_economics(
            story.mrr_movements, story.monthly_ending_mrr, AS_OF_MAY
        )
    )[-1]
    # One churned account in 2 + 3 + 3 + 3 account-months; 240 MRR gained and 170 lost.
    assert may_row == ("2024-05-01", 2, 35, 1 / 11, 240 / 170, pytest.approx(385))


def test_flags_only_unusually_high_churn_as_anomaly(spark):
    new_terms = [
        subscription(str(month), str(month), f"2024-0{month}-01")
        for month in range(1, 10)
    ]
    churned_term = subscription("x", "x", "2024-01-01", "2024-09-03", 90)
    models = make_models(
        spark,
        subscriptions=[*new_terms, churned_term],
        churn_events=[churn("c", "x", "2024-09-03")],
    )
    # Eight months of 0 and one of 90 have mean 10 and sample standard deviation 30.
    expected = [
        (f"2024-0{month}-01", 90 * (month == 9), 10, pytest.approx(30), month == 9)
        for month in range(1, 10)
    ]
    assert (
        values(churn_analysis.flag_churn_anomalies(models.reporting_mrr_waterfall))
        == expected
    )


@pytest.mark.parametrize(
    "newest, age, status",
    [
        ("2024-05-14", 1, "pass"),
        ("2024-05-08", 7, "warn"),
        ("2024-05-07", 8, "error"),
        (None, None, "error"),
    ],
)
def test_freshness_ignores_future_and_null_dates(spark, newest, age, status):
    accounts = make_source_df(
        spark,
        "accounts",
        [account("a", newest), account("b", "2024-05-16"), account("c", None)],
    )
    assert values(monitoring.check_freshness(accounts, "signup_date", AS_OF_MAY)) == [
        (3, 1, newest, age, status)
    ]


def test_survival_handles_right_censored_accounts(spark):
    signups = {
        "early": "2024-01-01",
        "late": "2024-01-01",
        "stays": "2024-01-01",
        "young": "2024-04-01",
    }
    events = [
        churn("1", "early", "2024-01-30"),
        churn("2", "late", "2024-03-01"),
        churn("3", "stays", "2023-12-31"),
    ]
    accounts = make_source_df(
        spark, "accounts", [account(*signup) for signup in signups.items()]
    )
    assert values(
        churn_analysis.estimate_account_survival(
            accounts, make_source_df(spark, "churn_events", events), AS_OF_MAY
        )
    ) == [
        ("FinTech", 0, 4, 1, 0, 0.75),
        ("FinTech", 1, 3, 0, 1, 0.75),
        ("FinTech", 2, 2, 1, 0, 0.375),
        ("FinTech", 4, 1, 0, 1, 0.375),
    ]


def test_backdated_end_date_does_not_restate_point_in_time_mrr(spark):
    updates = [
        update(1, "2024-05-02 23:00", BASELINE_SUBSCRIPTION, mrr_amount=30),
        update(2, "2024-05-04 08:00", BASELINE_SUBSCRIPTION, end_date="2024-04-01"),
    ]
    states = history.get_all_states(
        make_source_df(spark, "subscriptions", [BASELINE_SUBSCRIPTION]),
        make_source_df(spark, "subscription_updates", updates),
    )
    result = history.compute_point_in_time_mrr(states, date(2024, 5, 1), AS_OF_MAY)
    assert values(result, "state_date", "mrr") == [
        ("2024-05-01", 10),
        ("2024-05-02", 30),
        ("2024-05-03", 30),
    ]


def test_unlogged_churn_is_not_attributed_to_already_counted_event(spark):
    account_ids = ("after", "before", "flagged", "logged", "silent", "spent")
    terms = [
        subscription(account_id, account_id, "2024-01-01", "2024-04-01")
        for account_id in account_ids
    ]
    events = [
        churn("1", "after", "2024-05-01"),
        churn("2", "before", "2024-03-31"),
        churn("3", "flagged", "2024-04-02", is_reactivation=True),
        churn("4", "logged", "2024-04-02"),
        churn("5", "spent", "2024-03-02"),
    ]
    add_on = subscription("add-on", "spent", "2024-01-01", "2024-03-02")
    models = make_models(
        spark,
        AS_OF_MAY,
        subscriptions=[BASELINE_SUBSCRIPTION, add_on, *terms],
        churn_events=events,
    )
    result = restatements.find_unlogged_churn(
        models.mrr_movements, models.stg_churn_events, AS_OF_MAY
    )
    assert values(result, "account_id", "lost_mrr", "explanation") == [
        ("after", 100, "logged_month_after"),
        ("before", 100, "logged_month_before"),
        ("flagged", 100, "flagged_as_reactivation"),
        ("silent", 100, "no_event"),
        ("spent", 100, "no_event"),
    ]


def test_seat_effect_uses_previous_price(spark):
    terms = [
        subscription("1", "a", "2024-01-01", "2024-02-01", 100, seats=10),
        subscription("2", "a", "2024-02-01", None, 180, seats=15),
        subscription("3", "b", "2024-01-01", "2024-02-01", 40, seats=None),
        subscription("4", "b", "2024-02-01", None, 47, seats=2),
    ]
    result = drilldowns.split_seat_price_effects(
        make_models(spark, AS_OF_MAY, subscriptions=terms).paid_terms, AS_OF_MAY
    )
    assert values(result) == [("2024-02-01", 2, 87, 50, 30, 7)]


def test_trial_conversion_uses_sixty_day_window(spark):
    paid_start_dates = {
        "quick": "2024-01-11",
        "just": "2024-03-01",
        "slow": "2024-03-02",
        "customer": "2023-12-01",
    }
    terms = [
        subscription(f"trial {name}", name, "2024-01-01", is_trial=True)
        for name in (*paid_start_dates, "never")
    ]
    terms += [subscription(name, name, day) for name, day in paid_start_dates.items()]
    models = make_models(
        spark,
        subscriptions=[
            *terms,
            subscription("young", "young", "2024-05-01", is_trial=True),
        ],
    )
    result = growth.compute_trial_conversion(
        models.stg_subscriptions, models.stg_accounts, AS_OF_MAY
    )
    assert values(result) == [("2024-01-01", "unknown", 4, 2, 0.5, 35)]


def test_annual_prepayment_is_recognized_monthly_and_released_at_term_end(spark):
    terms = [
        subscription(
            "annual", "a", "2024-01-20", "2024-03-05", 10, billing_frequency="annual"
        ),
        subscription(
            "misspelt", "b", "2024-05-01", "2024-09-01", 7, billing_frequency="Annual"
        ),
    ]
    assert values(
        billing.compute_deferred_revenue(
            make_models(spark, AS_OF_MAY, subscriptions=terms).paid_terms, AS_OF_MAY
        )
    ) == [
        ("2024-01-01", 0, 120, 10, 0, 110),
        ("2024-02-01", 110, 0, 10, 0, 100),
        ("2024-03-01", 100, 0, 0, 100, 0),
        ("2024-04-01", 0, 0, 0, 0, 0),
        ("2024-05-01", 0, 7, 7, 0, 0),
    ]


def test_renewal_is_capped_at_mrr_due_and_requires_same_day_start(spark):
    terms = [
        subscription("plan", "grows", "2024-01-01", "2024-03-01", 100),
        subscription("add-on", "grows", "2024-02-01", "2024-03-01", 20),
        subscription("larger", "grows", "2024-03-01", "2024-05-16", 150),
        subscription("first", "shrinks", "2024-01-01", "2024-03-10", 50),
        subscription("smaller", "shrinks", "2024-03-10", "2024-05-15", 30),
        subscription("trial", "shrinks", "2024-05-15", is_trial=True),
        subscription("lapsed", "pauses", "2024-01-01", "2024-03-20", 30),
        subscription("void", "pauses", "2024-03-20", "2024-03-20"),
        subscription("day late", "pauses", "2024-03-21"),
        subscription("ownerless", None, "2024-01-01", "2024-04-01"),
    ]
    assert values(
        billing.compute_renewal_rates(
            make_source_df(spark, "subscriptions", terms), AS_OF_MAY
        )
    ) == [
        ("2024-03-01", 3, 2, 200, 150, 30, 0.75),
        ("2024-05-01", 1, 0, 30, 0, 0, 0),
    ]


def test_out_of_range_dates_are_reported_once_and_bounds_are_inclusive(spark):
    models = make_models(
        spark,
        accounts=[account("a", "2024-01-10")],
        subscriptions=[subscription("s", "a", "2024-01-09", "2024-05-17")],
        feature_usage=[
            usage("last", "s", "2024-05-17"),
            usage("over", "s", "2024-05-20"),
            usage("lost", "?", None),
        ],
        support_tickets=[ticket("t", "a", "2024-01-09 23:59")] * 2,
        churn_events=[churn("c", "a", "2024-01-10")],
    )
    assert values(
        find_date_violations(models.get, AS_OF_MAY),
        "record_id",
        "rule_name",
        "days_off",
    ) == [
        ("over", "after_end", 3),
        ("s", "after_as_of", 2),
        ("s", "before_signup", 1),
        ("t", "before_signup", 1),
    ]
