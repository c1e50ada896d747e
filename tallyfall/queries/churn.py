"""Churn and lost revenue analysis queries.

When ``warehouse_dir`` is set, queries read the built warehouse tables instead of the raw tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from tallyfall.operators import churn_analysis, leading_signs
from tallyfall.plans.build import build
from tallyfall.plans.refresh import open_warehouse
from tallyfall.plans.review import run_review
from tallyfall.queries.defaults import (
    AS_OF,
    open_models,
    resolve_output_dir,
    resolve_output_warehouse,
)
from tallyfall.sources.raw import ParquetSources


def churn_root_cause(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return churn events with same-month account health, ordered by month and ascending health score."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    # Use the input partition ID as a tiebreaker so the sort can split a skewed key across partitions.
    root_cause_df = models.churn_root_cause.withColumn("origin", spark_partition_id())
    return root_cause_df.orderBy(
        *map(asc_nulls_last, ("report_month", "health_score", "origin"))
    ).drop("origin")


def churn_drivers(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Label each churn event as low engagement, high errors, poor support or a combination."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    return churn_analysis.churn_drivers(models.churn_root_cause)


def health_vs_downside(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Compare overall account health with MRR lost to churn and contraction, by month."""
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    health_df = models.reporting_account_health_summary
    waterfall_df = models.reporting_mrr_waterfall
    return churn_analysis.compare_health_to_lost_mrr(health_df, waterfall_df).orderBy(
        asc_nulls_last("report_month")
    )


def churn_anomalies(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Flag months where churned MRR is more than two standard deviations above the mean."""
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    return churn_analysis.flag_churn_anomalies(models.reporting_mrr_waterfall)


def health_churn_correlation(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Correlate health signals with churn events in the same month and up to three months later."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    scorecard_df = models.fct_account_health_scorecard
    return churn_analysis.health_churn_correlation(
        scorecard_df, models.stg_churn_events, as_of
    )


def churn_reason_breakdown(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate churn by industry and stated reason, with subtotals, refunds and typical time to churn."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    return churn_analysis.count_churn_by_reason(models.fct_churn_events)


def account_survival(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate survival to first churn by industry, treating accounts that have not churned as censored."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    return churn_analysis.estimate_account_survival(
        models.stg_accounts, models.stg_churn_events, as_of
    )


def early_warning(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Return paying accounts whose health was critical in the previous month, with their MRR at risk."""
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    return leading_signs.early_warning(
        models.account_monthly_mrr, models.fct_account_health_scorecard
    )


def contraction_insights(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Group contractions by prior-month health to distinguish support-driven from self-service contractions."""
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    return leading_signs.contraction_insights(
        models.mrr_movements, models.fct_account_health_scorecard
    )


def expansion_validation(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Return expansions that follow a month of critical health, flagging accounts that later churned."""
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    return leading_signs.expansion_validation(
        models.mrr_movements, models.fct_account_health_scorecard
    )


def churn_rate_by_health_tier(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Compute paying accounts, MRR and their next-month churn rates per health tier."""
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    return leading_signs.compute_churn_rate_by_health_tier(
        models.account_monthly_mrr,
        models.fct_account_health_scorecard,
        models.mrr_movements,
        as_of,
    )


def churn_review_from_warehouse(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Write the six churn review analyses using only warehouse tables, and return a monthly summary of each.

    If ``warehouse_dir`` is not set, a warehouse is built first.
    """
    warehouse = (
        open_warehouse(spark, warehouse_dir)
        if warehouse_dir
        else resolve_output_warehouse(spark, None)
    )
    if not warehouse_dir:
        build(ParquetSources(spark, source_dir), warehouse, AS_OF)
    return run_review(warehouse, resolve_output_dir(spark, output_dir))
