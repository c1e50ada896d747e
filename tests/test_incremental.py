"""Incremental tables must match a full rebuild when batches are replayed, reordered or interrupted."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyfall.incremental.snapshots import SubscriptionHistory
from tallyfall.incremental.spine import IncrementalSpine
from tallyfall.incremental.subscriptions import SubscriptionState
from tallyfall.incremental.usage import IncrementalUsageFact
from tallyfall.incremental.usage_by_date import DatePartitionedUsage
from tallyfall.queries import changes, quality
from tallyfall.queries.defaults import open_models
from tallyfall.queries.definitions import load_sql_definition
from tallyfall.sources.raw import ParquetSources
from tests.builders import (
    assert_same_rows,
    make_source_df,
    subscription,
    update,
    usage,
    values,
)
from tests.duck import assert_matches_sql
from tests.faults import stop_before_commit_of

BASE_SUBSCRIPTION = subscription("s", "a", "2024-01-10")


def make_updates_df(spark, *records):
    return make_source_df(spark, "subscription_updates", list(records))


@pytest.mark.parametrize(
    "query",
    [
        changes.merge_subscriptions,
        changes.snapshot_subscriptions,
        changes.incremental_spine,
        changes.incremental_usage_fact,
    ],
)
def test_replaying_all_batches_is_idempotent(spark, messy_dir, tmp_path, query):
    query(spark, messy_dir, output_dir=str(tmp_path))
    files = set(tmp_path.rglob("*.parquet"))
    assert_matches_sql(
        query(spark, messy_dir, output_dir=str(tmp_path)),
        load_sql_definition(query.__name__),
        messy_dir,
    )
    assert set(tmp_path.rglob("*.parquet")) == files


def test_merge_is_atomic_and_ignores_stale_updates(spark, tmp_path):
    state = SubscriptionState(spark, str(tmp_path / "state"))
    state.initialize(make_source_df(spark, "subscriptions", [BASE_SUBSCRIPTION]))
    newer_update_df = make_updates_df(
        spark, update(1, "2024-03-01 09:00", BASE_SUBSCRIPTION, seats=None)
    )
    with stop_before_commit_of("state"):
        state.apply(newer_update_df)
    assert values(state.read(), "seats", "update_id") == [(1, None)]

    state.apply(newer_update_df)
    state.apply(
        make_updates_df(
            spark, update(2, "2024-02-01 09:00", BASE_SUBSCRIPTION, seats=5)
        )
    )
    assert values(state.read(), "seats", "update_id") == [(None, 1)]


def test_late_update_turns_noop_update_into_new_version(spark, tmp_path):
    history = SubscriptionHistory(spark, str(tmp_path))
    history.initialize(
        make_source_df(spark, "subscriptions", [BASE_SUBSCRIPTION]),
        make_updates_df(spark, update(1, "2024-03-01 09:00", BASE_SUBSCRIPTION)),
    )
    assert values(history.read(), "version_no", "is_current") == [(1, True)]

    late_update_df = make_updates_df(
        spark, update(2, "2024-02-01 09:00", BASE_SUBSCRIPTION, seats=5)
    )
    with stop_before_commit_of("versions"):
        history.apply(late_update_df)
    history.apply(late_update_df)
    assert values(history.read(), "version_no", "seats", "valid_from", "valid_to") == [
        (1, 1, None, "2024-02-01 09:00:00"),
        (2, 5, "2024-02-01 09:00:00", "2024-03-01 09:00:00"),
        (3, 1, "2024-03-01 09:00:00", None),
    ]

    history.apply(
        make_updates_df(spark, update(3, "2024-02-01 09:00", BASE_SUBSCRIPTION))
    )
    assert values(history.read(), "version_no", "is_current") == [(1, True)]


def test_spine_refresh_writes_only_changed_rows(spark, tmp_path):
    other_subscriptions = [
        subscription("open", "b", "2020-01-01"),
        subscription("ended", "c", "2020-01-01", "2021-01-01"),
    ]
    spine = IncrementalSpine(spark, str(tmp_path))
    spine.initialize(
        make_source_df(
            spark, "subscriptions", [BASE_SUBSCRIPTION, *other_subscriptions]
        ),
        date(2024, 3, 15),
    )
    end_date_update_df = make_updates_df(
        spark, update(1, "2024-03-20 09:00", BASE_SUBSCRIPTION, end_date="2024-02-15")
    )
    with stop_before_commit_of("spine"):
        spine.refresh(end_date_update_df, date(2024, 4, 15))
    spine.refresh(end_date_update_df, date(2024, 4, 15))

    assert values(spine.read().groupBy("subscription_id").count()) == [
        ("ended", 12),
        ("open", 52),
        ("s", 1),
    ]
    appended_df = spark.read.parquet(
        *(path for path in spine.read().inputFiles() if "segment=v0000000002" in path)
    )
    assert values(appended_df.where("report_month is not null"), "subscription_id") == [
        "open",
        "s",
    ]


def test_interrupted_usage_load_resumes_from_stored_watermark(spark, tmp_path):
    usage_records = [
        usage("moved", "s", "2024-01-31", loaded_at="2024-02-01 06:00"),
        usage("kept", "s", "2024-01-31", loaded_at="2024-02-01 06:00"),
        usage("moved", "s", "2024-02-01", loaded_at="2024-02-02 06:00"),
        usage("kept", "s", "2024-01-30", loaded_at="2024-02-02 06:00"),
        usage("kept", "s", "2024-01-31", loaded_at="2024-02-02 06:00"),
    ]
    fact = IncrementalUsageFact(spark, str(tmp_path / "usage"))
    subscriptions_df = make_source_df(spark, "subscriptions", [BASE_SUBSCRIPTION])
    fact.advance(
        make_source_df(spark, "feature_usage", usage_records[:2]), subscriptions_df
    )
    with stop_before_commit_of("usage"):
        fact.advance(
            make_source_df(spark, "feature_usage", usage_records), subscriptions_df
        )
    assert fact.table.notes()["loaded_through"] == "2024-02-01 06:00:00"

    fact.advance(
        make_source_df(spark, "feature_usage", usage_records), subscriptions_df
    )
    assert values(fact.read(), "usage_id", "usage_date", "batch_no") == [
        ("kept", "2024-01-31", 0),
        ("moved", "2024-02-01", 1),
    ]


def test_usage_batch_numbers_are_stable_across_restarts(spark, messy_dir, tmp_path):
    sources = ParquetSources(spark, messy_dir)
    first_batch_df = sources.read("feature_usage").where("loaded_at < '2025-10-01'")
    IncrementalUsageFact(spark, f"{tmp_path}/incremental_usage").advance(
        first_batch_df, sources.read("subscriptions")
    )
    fact_df = changes.incremental_usage_fact(spark, messy_dir, output_dir=str(tmp_path))
    assert_matches_sql(
        fact_df, load_sql_definition("incremental_usage_fact"), messy_dir
    )


def test_date_range_read_prunes_month_partitions(spark, messy_dir, tmp_path):
    fact_df = open_models(spark, messy_dir).fct_feature_usage
    partitioned_usage = DatePartitionedUsage(spark, str(tmp_path))
    partitioned_usage.replace(fact_df)
    for path in tmp_path.rglob("*.parquet"):
        if path.parent.name in ("usage_month=2025-02-01", "usage_month=2025-03-01"):
            assert pq.read_table(path).to_pandas()["usage_date"].is_monotonic_increasing
        else:
            # Deliberately corrupt the file so the read fails unless its partition is pruned.
            path.write_bytes(b"not parquet")
    first_day = date(2025, 2, 16)
    last_day = date(2025, 3, 15)
    assert_same_rows(
        partitioned_usage.read_days(first_day, last_day),
        fact_df.where(fact_df["usage_date"].between(first_day, last_day)),
    )


def test_quality_history_appends_new_days_and_overwrites_rerun_days(
    spark, messy_dir, tmp_path
):
    initial_df = quality.quality_history(
        spark, messy_dir, output_dir=str(tmp_path), last_day=date(2025, 6, 30)
    )
    assert max(values(initial_df, "load_date")) == "2025-06-30"
    history_df = quality.quality_history(
        spark, messy_dir, output_dir=str(tmp_path), first_day=date(2025, 3, 1)
    )
    assert_matches_sql(history_df, load_sql_definition("quality_history"), messy_dir)
