"""All ten tables must match a full build after every refresh, including interrupted or repeated ones."""

import re
from datetime import date

from pyspark.sql.functions import col

from tallyfall.cli import main
from tallyfall.functions.dates import timestamp_ntz_literal
from tallyfall.operators import history
from tallyfall.plans.models import Models
from tallyfall.plans.refresh import RefreshedWarehouse, open_warehouse
from tallyfall.session import run_in_parallel
from tallyfall.sources.raw import FrameSources, ParquetSources
from tallyfall.sources.schemas import SOURCE_NAMES
from tests.builders import (
    assert_same_rows,
    subscription,
    update,
    usage,
    values,
    write_sources,
)
from tests.faults import stop_before_commit_of
from tests.plans import recording_writes
from tests.test_build import TABLES


def full_build(sources, as_of, loaded_before):
    def read_before_cutoff(name):
        df = sources.read(name)
        return (
            df.filter(col("loaded_at") < timestamp_ntz_literal(loaded_before))
            if "loaded_at" in df.columns
            else df
        )

    subscriptions_df = history.get_latest_states(
        history.get_all_states(
            read_before_cutoff("subscriptions"),
            read_before_cutoff("subscription_updates"),
        )
    )
    return Models(
        FrameSources(
            {
                **{name: read_before_cutoff(name) for name in SOURCE_NAMES},
                "subscriptions": subscriptions_df,
            }
        ),
        as_of,
    )


def test_refreshed_tables_match_full_build(spark, messy_dir, tmp_path):
    sources = ParquetSources(spark, messy_dir)
    warehouse = RefreshedWarehouse(spark, str(tmp_path), "fresh")
    warehouse.refresh(sources, date(2025, 6, 30), date(2025, 7, 1))
    final_cutoffs = date(2026, 3, 15), date(2027, 1, 1)
    for table in ("usage", "scorecard"):
        with stop_before_commit_of(table):
            warehouse.refresh(sources, *final_cutoffs)
    assert (
        len(warehouse.refresh(sources, *final_cutoffs).results)
        == warehouse.check_results().read().count()
        == 49
    )

    expected_models = full_build(sources, *final_cutoffs)
    reopened_warehouse = open_warehouse(spark, str(tmp_path))
    run_in_parallel(
        spark,
        lambda name: assert_same_rows(
            reopened_warehouse.read(name), expected_models.get(name)
        ),
        TABLES,
    )
    for name in TABLES:
        assert_same_rows(
            spark.table(warehouse.sql_name(name)), reopened_warehouse.read(name)
        )


def test_subscription_updates_reassign_usage_and_rescore_only_affected_accounts(
    spark, tmp_path
):
    reassigned_subscription = subscription("moved", "a", "2024-01-01")
    late_subscription = subscription("late", "d", "2024-01-01")
    update_date = "2024-08-02"
    source_dir = write_sources(
        tmp_path / "in",
        subscriptions=[
            reassigned_subscription,
            subscription("idle", "c", "2024-01-01"),
        ],
        subscription_updates=[
            update(
                1, update_date, reassigned_subscription, update_date, account_id="b"
            ),
            update(2, update_date, late_subscription, update_date),
        ],
        feature_usage=[
            usage(name, name, "2024-02-03") for name in ("moved", "idle", "late")
        ],
    )
    command = ["refresh", source_dir, str(tmp_path / "out"), "--as-of"]
    assert (
        main([*command, "2024-07-31", "--loaded-before", "2024-08-01"])
        == main([*command, "2024-08-31"])
        == 0
    )

    warehouse = open_warehouse(spark, str(tmp_path / "out"))
    assert values(warehouse.read("fct_account_health_scorecard"), "account_id") == [
        "b",
        "c",
        "d",
    ]
    rescored_df = (
        warehouse.table("fct_account_health_scorecard").entries().filter("revision > 1")
    )
    assert values(rescored_df, "account_id") == ["a", "b", "d"]


def test_refresh_avoids_redundant_large_shuffles(shuffling_spark, messy_dir, tmp_path):
    warehouse = RefreshedWarehouse(shuffling_spark, str(tmp_path), sql_prefix=None)
    with recording_writes(shuffling_spark) as writes:
        warehouse.refresh(ParquetSources(shuffling_spark, messy_dir), date(2026, 3, 15))

    def find_targets_by_plan(pattern):
        return [target for target, plan in writes if re.search(pattern, plan)]

    assert "counts" not in find_targets_by_plan(r"Exchange hashpartitioning\(usage_id")
    assert not find_targets_by_plan(r"Exchange hashpartitioning\(key_hash")
    assert len(find_targets_by_plan(r"Window .*sum\(mrr_change")) == 1
