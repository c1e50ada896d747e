"""Tests for the physical plans of queries on large tables."""

import re
from datetime import date

import pytest

from tallyfall.queries import changes, quality, streams, warehouse
from tallyfall.queries.defaults import open_models
from tests.plans import plan_text, recording_writes, find_shuffled_scans


@pytest.fixture
def plan_of(shuffling_spark, messy_dir, capsys):
    def explain(model: str) -> str:
        getattr(open_models(shuffling_spark, messy_dir), model).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.M))


def test_spine_pushes_down_filter_and_has_no_shuffle(plan_of):
    plan = plan_of("monthly_subscription_spine")
    assert "GreaterThan(mrr_amount,0.00)" in plan
    assert count_shuffles(plan) == 0


def test_account_mrr_prunes_columns_and_explodes_months_after_shuffles(plan_of):
    plan = plan_of("account_monthly_mrr")
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "account_id",
        "start_date",
        "end_date",
        "mrr_amount",
        "is_trial",
    ]
    assert count_shuffles(plan) == 2
    assert plan.index("Generate") < plan.index("Exchange")


def test_usage_is_partially_deduplicated_before_single_shuffle(plan_of):
    plan = plan_of("stg_feature_usage")
    assert count_shuffles(plan) == 1
    assert re.search(r"row_number\(\), 1, Partial", plan)


def test_skewed_subscription_key_is_salted_when_table_is_too_large_to_broadcast(
    plan_of,
):
    assert re.search(
        r"hashpartitioning\(subscription_id#\d+, _salt", plan_of("fct_feature_usage")
    )


def test_mrr_summary_scans_subscriptions_twice(shuffling_spark, messy_dir):
    summary_df = open_models(shuffling_spark, messy_dir).reporting_mrr_summary
    summary_df.collect()
    final_plan = plan_text(summary_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*start_date", final_plan)) == 2


@pytest.mark.parametrize(
    "query", [warehouse.build_all_models, quality.quarantine_bad_rows]
)
def test_usage_is_deduplicated_once(shuffling_spark, messy_dir, query):
    with recording_writes(shuffling_spark) as writes:
        query(shuffling_spark, messy_dir)
    assert (
        len([target for target, plan in writes if "WindowGroupLimit [usage_id" in plan])
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        changes.merge_subscriptions,
        changes.incremental_usage_fact,
        streams.stream_health_scorecard,
    ],
)
def test_merge_scans_target_once_without_shuffling_it(
    shuffling_spark, messy_dir, query
):
    with recording_writes() as writes:
        query(shuffling_spark, messy_dir)
    merges = [
        (target, plan)
        for target, plan in writes
        if f"FileScan parquet {target}" in plan
    ]
    assert len(merges) >= 2
    for target, plan in merges:
        assert plan.count(f"FileScan parquet {target}") == 1
        assert target not in find_shuffled_scans(plan)


def test_single_day_quality_history_pushes_down_load_date_filter(
    shuffling_spark, messy_dir, tmp_path
):
    day = date(2025, 7, 1)
    quality.quality_history(
        shuffling_spark, messy_dir, output_dir=str(tmp_path), last_day=date(2025, 6, 30)
    )
    with recording_writes(shuffling_spark) as writes:
        quality.quality_history(
            shuffling_spark,
            messy_dir,
            output_dir=str(tmp_path),
            first_day=day,
            last_day=day,
        )
    scans = [
        scan
        for _, plan in writes
        for scan in re.findall(r"FileScan parquet \[[^]]*loaded_at.*", plan)
    ]
    assert scans and all(
        re.search(r"loaded_at#\d+ >=? 2025-0[67]", scan) for scan in scans
    )


def test_spine_is_shuffled_by_year_and_writes_one_file_per_month_partition(
    shuffling_spark, messy_dir, tmp_path
):
    with recording_writes(shuffling_spark) as writes:
        spine_df = warehouse.monthly_subscription_spine(
            shuffling_spark, messy_dir, output_dir=str(tmp_path)
        )
    [(_, plan)] = writes
    assert re.search(
        r"Exchange hashpartitioning\(_group.*\n.*year\(report_month#\d+\) AS _group",
        plan,
    )
    assert (
        len(list(tmp_path.rglob("report_month=*/*.parquet")))
        == spine_df.select("report_month").distinct().count()
    )
