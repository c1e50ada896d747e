"""Recurring revenue queries.

When ``warehouse_dir`` is set, queries read the built warehouse tables instead of the raw tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfall.operators import (
    accounts,
    billing,
    chains,
    daily,
    drilldowns,
    growth,
    restatements,
    retention,
    revenue,
    spine,
)
from tallyfall.queries.defaults import AS_OF, open_models


def account_subscription_rollup(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate subscriptions by account: counts, total MRR, first and latest start dates, tier and plan changes."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    return accounts.build_subscription_rollup(models.stg_subscriptions)


def account_churn_rollup(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate churn events by account: count, latest date, reactivation, reasons and refunds."""
    return accounts.build_churn_rollup(
        open_models(spark, source_dir, warehouse_dir=warehouse_dir).stg_churn_events
    )


def month_calendar(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Return a contiguous calendar of reporting months spanning all paid subscriptions."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    return spine.build_month_calendar(models.stg_subscriptions, as_of)


def account_monthly_mrr(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Return MRR per account and paying month."""
    return open_models(spark, source_dir, as_of, warehouse_dir).account_monthly_mrr


def first_active_month(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Return each account's first paying month."""
    return revenue.get_first_active_months(
        open_models(spark, source_dir, as_of, warehouse_dir).paid_terms
    )


def churn_months(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate churn events to one row per account and month to avoid double-counting churn."""
    return revenue.aggregate_churn_months(
        open_models(spark, source_dir, warehouse_dir=warehouse_dir).stg_churn_events
    )


def mrr_period_over_period(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each account's MRR with its MRR in the previous calendar month."""
    return revenue.compute_period_over_period(
        open_models(spark, source_dir, as_of, warehouse_dir).paid_terms
    )


def mrr_movements(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Return each account's monthly MRR changes, labelled by movement type."""
    return open_models(spark, source_dir, as_of, warehouse_dir).mrr_movements


def monthly_ending_mrr(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Return total MRR and paying account count per month."""
    return open_models(spark, source_dir, as_of, warehouse_dir).monthly_ending_mrr


def cohort_retention(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Compute monthly account and MRR retention for each cohort of new paying accounts."""
    return retention.compute_cohort_retention(
        open_models(spark, source_dir, as_of, warehouse_dir).paid_terms, as_of
    )


def net_revenue_retention(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Compute twelve-month net and gross revenue retention for each month."""
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    return retention.compute_revenue_retention(models.account_monthly_mrr, as_of)


def waterfall_by_segment(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Build the MRR waterfall by industry, country, referral source and initial plan."""
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    return drilldowns.build_waterfall_by_segment(
        models.mrr_movements, models.stg_accounts
    )


def subscription_movements(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Break down each account's net monthly MRR movement into subscription starts and ends."""
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    return drilldowns.build_subscription_movements(
        models.paid_terms, models.mrr_movements
    )


def top_mrr_movers(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Return the ten accounts with the largest MRR changes per month and movement type."""
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    return drilldowns.find_top_movers(models.mrr_movements, models.stg_accounts)


def restate_after_late_churn(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report lost MRR reclassified from contraction to churn by churn events that arrived after month end."""
    models = open_models(spark, source_dir, as_of)
    return restatements.restate_late_churn(
        models.mrr_movements, models.raw("churn_events")
    )


def unlogged_churn(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Find churned accounts classified as contraction because their churn event is missing, misdated or flagged."""
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    return restatements.find_unlogged_churn(
        models.mrr_movements, models.stg_churn_events, as_of
    )


def seat_price_split(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Decompose the monthly MRR change of retained accounts into seat and price effects."""
    return drilldowns.split_seat_price_effects(
        open_models(spark, source_dir, as_of, warehouse_dir).paid_terms, as_of
    )


def unit_economics(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Compute MRR per account, lapse rate, quick ratio and lifetime value for each month."""
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    return growth.compute_unit_economics(
        models.mrr_movements, models.monthly_ending_mrr, as_of
    )


def trial_conversion(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Compute 60-day trial-to-paid conversion by month and referral source."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    return growth.compute_trial_conversion(
        models.stg_subscriptions, models.stg_accounts, as_of
    )


def deferred_revenue(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Compute monthly billings, recognised revenue and deferred revenue from annual prepayments."""
    return billing.compute_deferred_revenue(
        open_models(spark, source_dir, as_of, warehouse_dir).paid_terms, as_of
    )


def renewal_rates(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the renewal rate and uplift for the MRR due for renewal each month."""
    return billing.compute_renewal_rates(
        open_models(spark, source_dir, warehouse_dir=warehouse_dir).stg_subscriptions,
        as_of,
    )


def daily_mrr(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Compute MRR, paying accounts, and started and ended MRR per day."""
    return daily.compute_daily_mrr(
        open_models(spark, source_dir, warehouse_dir=warehouse_dir).stg_subscriptions,
        as_of,
    )


def subscription_overlaps(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Measure paid subscription overlap per account to distinguish add-ons and double billing from renewals."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    return daily.compute_subscription_overlaps(models.stg_subscriptions, as_of)


def subscription_chains(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Trace each subscription through conversions, renewals and plan changes to the root of its chain."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    return chains.build_subscription_chains(models.stg_subscriptions)
