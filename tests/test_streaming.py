"""Tests that streaming jobs match their batch definitions regardless of arrival order or restarts."""

import os

import pyarrow.parquet as pq
import pytest

from tallyfall.queries.definitions import load_sql_definition
from tallyfall.queries.streams import stream_daily_tickets
from tallyfall.sources.raw import ParquetSources
from tallyfall.streaming.account_mrr import AccountMrrJob
from tallyfall.streaming.churn_tickets import TicketsBeforeChurnJob
from tallyfall.streaming.daily_tickets import DailyTicketsJob
from tallyfall.streaming.scorecard import ScorecardJob
from tallyfall.streaming.usage_log import UsageLogJob
from tests.builders import assert_same_rows, ticket, values, write_sources
from tests.duck import assert_matches_sql
from tests.faults import stop_before_commit_of


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "job")


@pytest.fixture
def subscriptions(spark, messy_dir):
    return ParquetSources(spark, messy_dir).read("subscriptions")


@pytest.fixture
def deliver(messy_dir, tmp_path):
    """Return a function that writes one batch of each feed to the landing directory.

    The source rows are in random order, so duplicates and corrections can appear in any batch.
    """

    def write_batch(job, batch_index: int, num_batches: int) -> None:
        for feed in job.feeds:
            table = pq.read_table(f"{messy_dir}/{feed}.parquet")
            feed_dir = tmp_path / "landing" / feed
            feed_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.take(list(range(batch_index, len(table), num_batches))),
                feed_dir / f"{batch_index}.parquet",
            )

    return write_batch


@pytest.fixture
def run_with_stops(deliver):
    """Return a function that runs a job with injected failures.

    It runs one successful batch, then one batch per table in which the job fails just before committing to that
    table and is restarted.
    """

    def run(job_factory, *tables: str):
        for batch_index, table in enumerate([None, *tables]):
            deliver(job_factory(), batch_index, len(tables) + 1)
            if table:
                with stop_before_commit_of(table):
                    job_factory().catch_up()
            job_factory().catch_up()
        return job_factory()

    return run


def test_usage_log_ingests_each_file_exactly_once(
    spark, messy_dir, folders, subscriptions, deliver
):
    job = UsageLogJob(spark, *folders, subscriptions)
    deliver(job, 0, 3)
    streaming_query = job.start(every="0 seconds")
    try:
        deliver(job, 1, 3)
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    initial_log_files = set(job.log().inputFiles())
    deliver(job, 2, 3)
    # Simulate a file moved in from an archive, which keeps its old modification time.
    os.utime(f"{job.landing_dir}/feature_usage/2.parquet", (1e9, 1e9))
    job.catch_up()
    job.catch_up()

    assert initial_log_files < set(job.log().inputFiles())
    assert_same_rows(job.log(), ParquetSources(spark, messy_dir).read("feature_usage"))
    assert_matches_sql(job.read(), load_sql_definition("stream_usage_log"), messy_dir)


def test_account_mrr_matches_batch_after_restarts(
    spark, messy_dir, folders, subscriptions, run_with_stops
):
    job = run_with_stops(
        lambda: AccountMrrJob(spark, *folders, subscriptions),
        "accounts",
        "subscriptions",
    )
    assert_matches_sql(
        job.read(), load_sql_definition("stream_subscription_mrr"), messy_dir
    )


def test_scorecard_matches_batch_after_restarts(
    spark, messy_dir, folders, subscriptions, run_with_stops
):
    job = run_with_stops(
        lambda: ScorecardJob(spark, *folders, subscriptions),
        "scorecard",
        "usage",
        "tickets",
    )
    assert_matches_sql(
        job.read(), load_sql_definition("stream_health_scorecard"), messy_dir
    )


def test_daily_tickets_match_batch_after_restarts(
    spark, messy_dir, folders, run_with_stops
):
    job = run_with_stops(
        lambda: DailyTicketsJob(spark, *folders), "days", "late_tickets", "tickets"
    )
    assert_matches_sql(
        job.read(), load_sql_definition("stream_daily_tickets"), messy_dir
    )
    late_tickets_sql = "SELECT DISTINCT * FROM support_tickets WHERE loaded_at > submitted_at + INTERVAL 7 DAY"
    assert_matches_sql(job.late_tickets.read(), late_tickets_sql, messy_dir)


def test_tickets_before_churn_match_batch_after_restarts(
    spark, messy_dir, folders, run_with_stops
):
    job = run_with_stops(
        lambda: TicketsBeforeChurnJob(spark, *folders), "events", "tickets"
    )
    assert_matches_sql(
        job.read(), load_sql_definition("stream_tickets_before_churn"), messy_dir
    )


def test_backfill_resumes_after_failure_and_ingests_only_new_loads(spark, tmp_path):
    def run_backfill():
        daily_df = stream_daily_tickets(
            spark, source_dir, output_dir=str(tmp_path / "out")
        )
        return values(daily_df, "ticket_date", "ticket_count", "late_tickets")

    tickets = [
        ticket(f"t{day}", "a", "2024-01-01 09:00", loaded_at=f"2024-01-0{day} 09:00")
        for day in (1, 8, 9)
    ]
    source_dir = write_sources(tmp_path / "in", support_tickets=tickets[:2])
    with stop_before_commit_of("days"):
        run_backfill()
    assert run_backfill() == [("2024-01-01", 2, 0)]
    write_sources(tmp_path / "in", support_tickets=tickets)
    assert run_backfill() == run_backfill() == [("2024-01-01", 2, 1)]
    assert (
        spark.read.option("recursiveFileLookup", True)
        .parquet(str(tmp_path / "out" / "landing"))
        .count()
        == 3
    )
