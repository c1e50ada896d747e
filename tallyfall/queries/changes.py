"""Queries that update tables incrementally and measure the effect of data changes on reported metrics.

The ``cutoffs`` split a feed into batches by ``loaded_at``. When rerun with the same ``output_dir``, a query
resumes from the stored tables.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyfall.incremental.snapshots import SubscriptionHistory
from tallyfall.incremental.spine import IncrementalSpine
from tallyfall.incremental.subscriptions import SubscriptionState
from tallyfall.incremental.usage import IncrementalUsageFact
from tallyfall.operators import history, restatements, revenue, spine
from tallyfall.plans.models import Models
from tallyfall.queries.defaults import AS_OF, FEED_END, open_models, resolve_output_dir
from tallyfall.sources.raw import split_by_arrival


def merge_subscriptions(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2026, 1, 16), date(2026, 2, 16)),
) -> DataFrame:
    """Upsert the change feed into the stored subscriptions, and classify how each differs from the extract."""
    models = open_models(spark, source_dir)
    state = SubscriptionState(
        spark, f"{resolve_output_dir(spark, output_dir)}/subscription_state"
    )
    state.initialize(models.raw("subscriptions"))
    for batch_df in split_by_arrival(models.raw("subscription_updates"), cutoffs):
        state.apply(batch_df)
    return history.classify_changes(state.read(), models.raw("subscriptions"))


def snapshot_subscriptions(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2026, 2, 1),),
) -> DataFrame:
    """Maintain an SCD Type 2 history of each subscription's plan tier, seats and MRR."""
    models = open_models(spark, source_dir)
    subscription_history = SubscriptionHistory(
        spark, f"{resolve_output_dir(spark, output_dir)}/subscription_history"
    )
    first_batch_df, *remaining_batches = split_by_arrival(
        models.raw("subscription_updates"), cutoffs
    )
    subscription_history.initialize(models.raw("subscriptions"), first_batch_df)
    for batch_df in remaining_batches:
        subscription_history.apply(batch_df)
    return subscription_history.read()


def incremental_spine(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    extracted_on: date = AS_OF,
    cutoffs: Sequence[date] = (date(2026, 2, 1),),
    as_of: date = FEED_END,
) -> DataFrame:
    """Initialize the monthly spine from the extract, then refresh it for the day before each cutoff and ``as_of``."""
    models = open_models(spark, source_dir)
    monthly_spine = IncrementalSpine(
        spark, f"{resolve_output_dir(spark, output_dir)}/incremental_spine"
    )
    monthly_spine.initialize(models.raw("subscriptions"), extracted_on)
    refresh_dates = [*(cutoff - timedelta(days=1) for cutoff in cutoffs), as_of]
    for batch_df, refresh_date in zip(
        split_by_arrival(models.raw("subscription_updates"), cutoffs),
        refresh_dates,
        strict=True,
    ):
        monthly_spine.refresh(batch_df, refresh_date)
    return monthly_spine.read()


def incremental_usage_fact(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2025, 10, 1), date(2025, 11, 1)),
) -> DataFrame:
    """Upsert each batch into the stored usage fact, replacing earlier versions with corrected records."""
    models = open_models(spark, source_dir)
    usage_fact = IncrementalUsageFact(
        spark, f"{resolve_output_dir(spark, output_dir)}/incremental_usage"
    )
    for batch_no, batch_df in enumerate(
        split_by_arrival(models.raw("feature_usage"), cutoffs)
    ):
        usage_fact.advance(batch_df, models.raw("subscriptions"), batch_no)
    return usage_fact.read()


def point_in_time_mrr(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date = AS_OF,
    last_day: date = FEED_END,
) -> DataFrame:
    """Return MRR by plan tier for each day of the feed, using the subscription records in effect on that day."""
    return history.compute_point_in_time_mrr(
        _load_subscription_states(open_models(spark, source_dir)), first_day, last_day
    )


def plan_migrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly migrations between plan tiers and their effect on MRR."""
    return history.compute_plan_migrations(
        _load_subscription_states(open_models(spark, source_dir))
    )


def restate_after_updates(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compare the previously reported MRR waterfall with its restatement after merging subscription updates."""
    models = open_models(spark, source_dir, as_of)
    paid_terms_df = spine.paid_terms(
        history.get_latest_states(_load_subscription_states(models)), as_of
    )
    restated_df = revenue.build_mrr_waterfall(
        revenue.mrr_movements(paid_terms_df, models.stg_churn_events)
    )
    return restatements.compare_waterfalls(
        models.reporting_mrr_waterfall, restated_df, as_of
    )


def _load_subscription_states(models: Models) -> DataFrame:
    return history.get_all_states(
        models.raw("subscriptions"), models.raw("subscription_updates")
    )
