"""Queries that backfill the streaming jobs from the raw tables.

Each query writes unprocessed data to ``<output_dir>/landing``, runs its job until the backlog is processed, and
returns the result. Rerunning with the same ``output_dir`` resumes from the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfall.queries.defaults import resolve_output_dir
from tallyfall.sources.raw import ParquetSources
from tallyfall.streaming.account_mrr import AccountMrrJob
from tallyfall.streaming.backfill import backfill
from tallyfall.streaming.churn_tickets import TicketsBeforeChurnJob
from tallyfall.streaming.daily_tickets import DailyTicketsJob
from tallyfall.streaming.scorecard import ScorecardJob
from tallyfall.streaming.usage_log import UsageLogJob


def stream_usage_log(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append incoming usage files to a log exactly once, and return the usage fact table derived from it."""
    sources = ParquetSources(spark, source_dir)
    root = resolve_output_dir(spark, output_dir)
    return backfill(
        UsageLogJob(spark, f"{root}/landing", root, sources.read("subscriptions")),
        sources,
    )


def stream_subscription_mrr(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update each account's current MRR from the subscription change stream."""
    sources = ParquetSources(spark, source_dir)
    root = resolve_output_dir(spark, output_dir)
    return backfill(
        AccountMrrJob(spark, f"{root}/landing", root, sources.read("subscriptions")),
        sources,
    )


def stream_health_scorecard(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update health scores from the usage and ticket streams, including late-arriving and corrected records."""
    sources = ParquetSources(spark, source_dir)
    root = resolve_output_dir(spark, output_dir)
    return backfill(
        ScorecardJob(spark, f"{root}/landing", root, sources.read("subscriptions")),
        sources,
    )


def stream_daily_tickets(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count streaming tickets per day and priority, dropping duplicates and quarantining very late tickets."""
    sources = ParquetSources(spark, source_dir)
    root = resolve_output_dir(spark, output_dir)
    return backfill(DailyTicketsJob(spark, f"{root}/landing", root), sources)


def stream_tickets_before_churn(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Enrich streaming churn events with the account's tickets from the preceding 30 days."""
    sources = ParquetSources(spark, source_dir)
    root = resolve_output_dir(spark, output_dir)
    return backfill(TicketsBeforeChurnJob(spark, f"{root}/landing", root), sources)
