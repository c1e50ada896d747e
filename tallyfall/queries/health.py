"""Account health, product usage and support queries.

When ``warehouse_dir`` is set, queries read the built warehouse tables instead of the raw tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfall.operators import health, health_trends, product, sketches, support
from tallyfall.queries.defaults import AS_OF, open_models


def monthly_usage_signals(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate deduplicated product usage by account and month."""
    return health.aggregate_usage_signals(
        open_models(spark, source_dir, warehouse_dir=warehouse_dir).fct_feature_usage
    )


def monthly_support_signals(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate ticket volume, satisfaction, escalations and resolution time by account and month."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    return health.aggregate_support_signals(models.fct_support_tickets)


def score_health_rescaled(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the standard health score and a variant using a five-point satisfaction scale and capped engagement."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    return health.rescale_health_scores(models.fct_account_health_scorecard)


def health_tier_transitions(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Count month-over-month account transitions between health tiers."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    return health_trends.count_tier_transitions(
        models.fct_account_health_scorecard, as_of
    )


def health_by_signup_cohort(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate account health by signup month and account age."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    return health_trends.aggregate_health_by_signup_cohort(
        models.fct_account_health_scorecard, models.stg_accounts
    )


def account_health_trend(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each paying account's last three months of usage with the previous three to detect declines."""
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    scorecard_df = models.fct_account_health_scorecard
    return health_trends.compute_account_health_trend(
        models.account_monthly_mrr, scorecard_df, as_of
    )


def feature_adoption(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute adoption among active accounts, beta usage and error rate per feature and month."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    return product.compute_feature_adoption(models.fct_feature_usage)


def support_by_plan(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate support turnaround, escalations and satisfaction by priority and plan at ticket creation."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    return support.aggregate_support_by_plan(
        models.stg_support_tickets, models.stg_subscriptions
    )


def approx_active_accounts(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct accounts per feature for each month and the trailing twelve months."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    return sketches.active_accounts(models.fct_feature_usage)


def approx_health_percentiles(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate health score percentiles per month and industry."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    return sketches.estimate_health_percentiles(
        models.fct_account_health_scorecard, models.stg_accounts
    )


def approx_heavy_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find heavy-hitter subscriptions that account for at least 1% of a month's raw usage feed."""
    return sketches.find_heavy_hitter_subscriptions(
        open_models(spark, source_dir).raw("feature_usage")
    )
