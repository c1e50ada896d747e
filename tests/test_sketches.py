"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallyfall.operators.sketches import (
    active_accounts,
    find_heavy_hitter_subscriptions,
)
from tallyfall.queries import health
from tallyfall.queries.definitions import load_sql_definition
from tests.builders import values
from tests.duck import connect


@pytest.fixture(params=["sample", "messy"])
def source_dir(request, data_dir, messy_dir):
    return str(data_dir / "sf0.1") if request.param == "sample" else messy_dir


def index_by_first_two_columns(rows):
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def test_approx_active_accounts(spark, source_dir):
    query = f"""
        SELECT (date_trunc('month', usage_date) + to_months(age::INT))::DATE, ifnull(feature_name, 'unknown'),
            count(*) FILTER (age = 0), count(DISTINCT account_id) FILTER (age = 0), count(DISTINCT account_id)
        FROM (SELECT *, unnest(range(12)) AS age FROM ({load_sql_definition("fct_feature_usage")}))
        WHERE account_id IS NOT NULL AND usage_date IS NOT NULL
        GROUP BY 1, 2
        HAVING min(age) = 0
    """
    exact = index_by_first_two_columns(connect(source_dir).sql(query).fetchall())
    estimated = index_by_first_two_columns(
        health.approx_active_accounts(spark, source_dir).collect()
    )
    assert estimated.keys() == exact.keys()
    for key, (event_count, *account_counts) in estimated.items():
        assert event_count == exact[key][0]
        assert account_counts == pytest.approx(exact[key][1:], rel=0.05, abs=0)


def test_active_accounts_when_cardinality_exceeds_sketch_size(spark):
    usage_df = spark.range(600_000).selectExpr(
        "string(id % 300000) as account_id",
        "add_months(date'2024-01-01', int(id div 200000)) as usage_date",
        "'search' as feature_name",
    )
    estimates = values(
        active_accounts(usage_df), "report_month", "monthly_accounts", "yearly_accounts"
    )
    assert estimates[2][1:] == pytest.approx((200_000, 300_000), rel=0.04)


def test_approx_health_percentiles(spark, source_dir):
    query = f"""
        SELECT report_month, ifnull(industry, 'unknown'), list(health_score ORDER BY health_score)
        FROM ({load_sql_definition("fct_account_health_scorecard")}) LEFT JOIN accounts USING (account_id)
        WHERE report_month IS NOT NULL AND health_score IS NOT NULL
        GROUP BY 1, 2
    """
    exact = index_by_first_two_columns(connect(source_dir).sql(query).fetchall())
    estimated = index_by_first_two_columns(
        health.approx_health_percentiles(spark, source_dir).collect()
    )
    assert estimated.keys() == exact.keys()
    for key, (count, *percentiles) in estimated.items():
        [scores] = exact[key]
        assert count == len(scores)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), percentiles, strict=True):
            assert estimate in scores
            assert bisect_left(scores, estimate) / count <= quantile + 0.01
            assert bisect_right(scores, estimate) / count >= quantile - 0.01


def test_approx_heavy_subscriptions(spark, source_dir):
    query = """
        SELECT date_trunc('month', usage_date)::DATE AS month, subscription_id,
            sum(count(*)) OVER (PARTITION BY month), count(*)
        FROM feature_usage
        WHERE subscription_id IS NOT NULL AND usage_date IS NOT NULL
        GROUP BY 1, 2
    """
    exact = index_by_first_two_columns(connect(source_dir).sql(query).fetchall())
    estimated = index_by_first_two_columns(
        health.approx_heavy_subscriptions(spark, source_dir).collect()
    )
    assert estimated.keys() >= {
        key for key, (month_total, count) in exact.items() if count * 100 >= month_total
    }
    for key, (month_total, estimate) in estimated.items():
        assert month_total == exact[key][0]
        assert exact[key][1] * 200 >= month_total
        assert abs(estimate - exact[key][1]) * 200 <= month_total


def test_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    id_expr = "case when id % 100 = 0 then 'heavy' when id % 250 = 1 then 'light' else string(id) end"
    usage_df = spark.range(500_000).selectExpr(
        f"{id_expr} as subscription_id", "date'2024-01-05' as usage_date"
    )
    [(sub_id, estimate)] = values(
        find_heavy_hitter_subscriptions(usage_df), "subscription_id", "estimated_rows"
    )
    assert (sub_id, estimate) == ("heavy", pytest.approx(5000, abs=1000))
