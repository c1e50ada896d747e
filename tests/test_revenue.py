from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyfall.functions.frames import create_small_dataframe
from tallyfall.operators.chains import build_subscription_chains
from tallyfall.operators.checks import WaterfallBalances
from tests import example
from tests.builders import churn, make_source_df, make_models, subscription, values


@pytest.fixture(scope="module")
def models(spark):
    return make_models(spark, example.AS_OF, **example.TABLES)


def test_spine_includes_start_month_and_excludes_end_month(models):
    spine_df = models.monthly_subscription_spine.selectExpr(
        "subscription_id", "month(report_month)"
    )
    expected = {
        "sub1": range(1, 7),
        "sub2": (2, 3),
        "sub3": (1, 2),
        "sub4": (6,),
        "sub5": (1,),
        "sub8": (6,),
    }
    assert values(spine_df) == [
        (sub_id, month) for sub_id, months in expected.items() for month in months
    ]


def test_mrr_waterfall(models):
    assert values(models.reporting_mrr_waterfall) == [
        ("2024-01-01", "new", 3, 340),
        ("2024-02-01", "contraction", 1, -40),
        ("2024-02-01", "expansion", 1, 50),
        ("2024-03-01", "churn", 1, -200),
        ("2024-04-01", "churn", 1, -50),
        ("2024-06-01", "reactivation", 1, 100),
    ]


def test_summary_skips_months_without_movements(models):
    columns = (
        "report_month",
        "active_accounts",
        "beginning_mrr",
        "net_mrr_change",
        "ending_mrr",
    )
    assert values(
        models.reporting_mrr_summary,
        *columns,
        "net_mrr_growth_rate_pct",
        "gross_mrr_churn_rate_pct",
    ) == [
        ("2024-01-01", 3, None, 340, 340, None, None),
        ("2024-02-01", 2, 340, 10, 350, 2.94, 0),
        ("2024-03-01", 1, 350, -200, 150, -57.14, 57.14),
        ("2024-04-01", 1, 150, -50, 100, -33.33, 33.33),
        ("2024-06-01", 2, 100, 100, 200, 100, 0),
    ]


def test_account_dimension(models):
    columns = (
        "account_id",
        "current_total_mrr",
        "current_plan_tier",
        "churn_reasons",
        "account_lifetime_days",
    )
    rows = values(models.dim_accounts, *columns, "total_subscriptions")
    assert rows[1] == ("acc2", 300, "Pro", "pricing, support", 99, 3)
    assert rows[4] == ("acc5", None, None, None, 197, None)


def test_subscription_status_uses_first_matching_rule(models):
    statuses = dict(
        values(models.fct_subscriptions, "subscription_id", "subscription_status")
    )
    assert [statuses[key] for key in ("sub6", "sub3", "sub1", "sub2")] == [
        "trial",
        "churned",
        "active",
        "inactive",
    ]


def test_spine_excludes_ineligible_subscriptions(spark):
    subscriptions = [
        subscription("perhaps a trial", "a", "2024-01-01", is_trial=None),
        subscription("unpriced", "a", "2024-01-01", mrr_amount=None),
        subscription("free", "a", "2024-01-01", mrr_amount=0),
        subscription("credit", "a", "2024-01-01", mrr_amount=-1),
        subscription("undated", "a", None),
        subscription("backwards", "a", "2024-03-01", "2024-01-01"),
        subscription("not begun", "a", "2024-07-01"),
    ]
    assert make_models(
        spark, example.AS_OF, subscriptions=subscriptions
    ).monthly_subscription_spine.isEmpty()


def test_spine_has_no_length_limit(spark):
    subscriptions = [subscription("s", "a", "1974-07-31")]
    assert (
        make_models(
            spark, example.AS_OF, subscriptions=subscriptions
        ).monthly_subscription_spine.count()
        == 600
    )


def test_only_open_ended_subscriptions_are_capped_at_reporting_month(spark):
    subscriptions = [
        subscription("open", "a", "2024-06-01"),
        subscription("dated", "b", "2024-06-01", "2024-09-15", 5),
    ]
    models = make_models(spark, example.AS_OF, subscriptions=subscriptions)
    assert values(models.reporting_mrr_waterfall) == [
        ("2024-06-01", "new", 2, 105),
        ("2024-07-01", "contraction", 1, -100),
    ]
    assert values(models.stg_subscriptions, "subscription_id", "is_active") == [
        ("dated", False),
        ("open", True),
    ]


def test_waterfall_ignores_churn_events_without_mrr_decrease(spark):
    subscriptions = [
        subscription("s1", "a", "2024-01-01", "2024-03-10"),
        subscription("s2", "a", "2024-03-10"),
    ]
    events = [churn("c1", "a", "2024-01-20"), churn("c2", "a", "2024-03-10")]
    models = make_models(
        spark, example.AS_OF, subscriptions=subscriptions, churn_events=events
    )
    assert values(models.reporting_mrr_waterfall, "movement_type") == ["new"]


def test_balance_check_flags_gap_month_without_paying_accounts(spark):
    subscriptions = [
        subscription("s1", "a", "2024-01-01", "2024-02-01"),
        subscription("s2", "a", "2024-03-01", "2024-04-01", 60),
    ]
    summary_df = make_models(
        spark, example.AS_OF, subscriptions=subscriptions
    ).reporting_mrr_summary
    assert values(WaterfallBalances().balances(summary_df)) == [
        ("2024-03-01", 100, 60, 60, 100, True)
    ]


def test_balance_check_detects_missing_spine_rows(spark):
    models = make_models(spark, example.AS_OF, **example.TABLES)
    models.pin(
        "monthly_subscription_spine",
        models.monthly_subscription_spine.filter("subscription_id != 'sub8'"),
    )
    assert values(
        WaterfallBalances().offenders(models.reporting_mrr_summary), "report_month"
    ) == ["2024-06-01"]


def test_balance_check_tolerates_up_to_one_dollar(spark):
    rows = [
        (date(2024, 1, 1), Decimal(10), Decimal(5), Decimal(ending))
        for ending in ("13.99", "14", "16", "16.01")
    ]
    amount_fields = ", ".join(
        f"{name} decimal(18,2)"
        for name in ("beginning_mrr", "net_mrr_change", "ending_mrr")
    )
    summary_df = create_small_dataframe(
        spark, rows, f"report_month date, {amount_fields}"
    )
    assert values(WaterfallBalances().offenders(summary_df), "ending_mrr") == [
        13.99,
        16.01,
    ]


def test_long_subscription_chain_resolves_to_root(spark):
    dates = [date(2020, 1, 1) + timedelta(days=i) for i in range(1001)]
    subscriptions = [
        subscription(f"s{i:04}", "a", dates[i], dates[i + 1]) for i in range(1000)
    ]
    chains_df = build_subscription_chains(
        make_source_df(spark, "subscriptions", subscriptions)
    )
    assert values(
        chains_df, "depth", "subscription_id", "root_id", "chain_start_date"
    ) == [(i, f"s{i:04}", "s0000", "2020-01-01") for i in range(1000)]
