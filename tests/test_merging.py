"""Tests for caching, shuffles and per-task data volume during batch merges."""

import re

from tallyfall.functions.frames import create_small_dataframe
from tallyfall.incremental.totals import RunningTotals
from tallyfall.incremental.usage import IncrementalUsageFact
from tallyfall.sources.keyed_logs import KeyedLog
from tallyfall.sources.raw import ParquetSources
from tallyfall.streaming.backfill import backfill
from tallyfall.streaming.jobs import MergingJob
from tests.builders import assert_same_rows, make_models, subscription, usage, values
from tests.plans import plan_text, recording_writes


def make_amounts_df(spark, *rows):
    return create_small_dataframe(spark, rows, "id string, amount bigint")


def test_micro_batch_is_not_cached(spark, messy_dir, tmp_path):
    plans = []

    class PlanRecordingJob(MergingJob):
        feeds = ("feature_usage", "support_tickets")

        def apply(self, batch, batch_id):
            plans.extend(map(plan_text, batch.values()))

        def read(self):
            return None

    backfill(
        PlanRecordingJob(spark, str(tmp_path / "landing"), str(tmp_path)),
        ParquetSources(spark, messy_dir),
        batches=1,
    )
    assert ["InMemoryTableScan" in plan for plan in plans] == [False, False]


def test_bucket_count_scales_beyond_core_count_for_large_tables(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    log = KeyedLog(session, tmp_path, ["id"])
    num_cores = spark.sparkContext.defaultParallelism
    assert [
        log._bucket_count(session.range(num_rows)) for num_rows in (10, 10**9)
    ] == [num_cores, max(num_cores, 200)]


def test_usage_deduplication_and_bucketing_share_one_shuffle(
    spark, messy_dir, tmp_path
):
    sources = ParquetSources(spark, messy_dir)
    with recording_writes(spark) as writes:
        IncrementalUsageFact(spark, tmp_path).merge(
            sources.read("feature_usage"), sources.read("subscriptions"), 0
        )
    [(_, plan)] = writes
    assert re.findall(r"Exchange hashpartitioning\((usage_id|key_hash)", plan) == [
        "usage_id"
    ]


def test_merge_matches_full_build_with_duplicate_and_missing_subscriptions(
    spark, tmp_path
):
    subscription_account_pairs = [
        ("twice", "a"),
        ("twice", "b"),
        ("twice", None),
        ("unowned", None),
        (None, "c"),
    ]
    models = make_models(
        spark,
        subscriptions=[
            subscription(*pair, "2024-01-01") for pair in subscription_account_pairs
        ],
        feature_usage=[
            usage(name, name, "2024-02-03")
            for name in ("twice", "twice", "unowned", "unknown", None)
        ],
    )
    fact = IncrementalUsageFact(spark, tmp_path)
    fact.merge(models.raw("feature_usage"), models.raw("subscriptions"), 0)
    assert_same_rows(fact.read().drop("batch_no"), models.fct_feature_usage)


def test_null_key_total_is_rewritten_only_when_changed(spark, tmp_path):
    totals = RunningTotals(spark, tmp_path, ["id"])
    for batch_id, rows in enumerate([[("a", 1), (None, 2)], [("a", 10)], [(None, 20)]]):
        totals.add(make_amounts_df(spark, *rows), batch_id)
    assert values(totals.read()) == [("a", 11), (None, 22)]
    assert totals.table.entries().count() == 4


def test_keyed_log_keeps_stored_layout_until_compaction(spark, tmp_path):
    KeyedLog(spark, tmp_path, ["id"]).append(make_amounts_df(spark, ("a", 1), ("b", 2)))
    log = KeyedLog(spark, tmp_path, ["id"], by_key=True)
    log.append(make_amounts_df(spark, ("a", 10)))
    for is_hashed in (True, False):
        assert ("key_hash" in log.entries().columns) == is_hashed
        assert (
            values(log.read())
            == values(spark.sql(log.as_sql()))
            == [("a", 10), ("b", 2)]
        )
        assert values(log.read(for_keys=make_amounts_df(spark, ("a", 0)))) == [
            ("a", 10)
        ]
        log.compact()
