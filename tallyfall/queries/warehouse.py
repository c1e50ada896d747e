"""Entry points for building the full warehouse or individual models."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tallyfall.functions.frames import (
    prepend_literal_columns,
    create_small_dataframe,
    union_all,
)
from tallyfall.incremental.usage_by_date import DatePartitionedUsage
from tallyfall.operators.monitoring import profile_columns
from tallyfall.operators.product import aggregate_usage_by_month
from tallyfall.operators.revenue import MOVEMENT_TYPES
from tallyfall.plans.build import BuildReport, build
from tallyfall.plans.catalog import STAGING_MODELS
from tallyfall.plans.refresh import RefreshedWarehouse
from tallyfall.plans.warehouse import Warehouse
from tallyfall.queries.defaults import (
    AS_OF,
    FEED_END,
    open_models,
    resolve_output_dir,
    resolve_output_warehouse,
)
from tallyfall.session import run_in_parallel
from tallyfall.sources.raw import ParquetSources


def build_all_models(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild and validate all fifteen models and return a summary of each. Failed checks are non-blocking."""
    report = build(
        ParquetSources(spark, source_dir),
        resolve_output_warehouse(spark, output_dir),
        as_of,
    )
    rows = [
        (
            name,
            outcome.spec.layer,
            outcome.spec.materialization,
            outcome.row_count,
            outcome.column_count,
        )
        for name, outcome in report.outcomes.items()
    ]
    schema = "model_name string, layer string, materialization string, row_count bigint, column_count int"
    return create_small_dataframe(spark, rows, schema)


def build_gated_by_checks(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    max_failure_pcts: Sequence[int] = (0, 1),
) -> DataFrame:
    """Build one warehouse per data quality failure threshold and return each model's status in each build."""
    output_root = resolve_output_dir(spark, output_dir)

    def build_with_threshold(threshold_pct: int) -> BuildReport:
        warehouse = Warehouse(
            spark, f"{output_root}/max_failure_pct_{threshold_pct}", sql_prefix=None
        )
        return build(
            ParquetSources(spark, source_dir),
            warehouse,
            as_of,
            max_failure_pct=threshold_pct,
        )

    rows = [
        (
            threshold_pct,
            name,
            outcome.status,
            len(outcome.blocking) if outcome.checks else None,
            outcome.row_count,
        )
        for threshold_pct, report in zip(
            max_failure_pcts,
            run_in_parallel(spark, build_with_threshold, max_failure_pcts),
            strict=True,
        )
        for name, outcome in report.outcomes.items()
    ]
    schema = "max_failure_pct int, model_name string, status string, blocking_checks int, row_count bigint"
    return create_small_dataframe(spark, rows, schema)


def resume_build(
    spark: SparkSession, source_dir: str, *, output_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Resume an interrupted build in ``output_dir`` and report which run wrote each table."""
    report = build(
        ParquetSources(spark, source_dir),
        Warehouse(spark, output_dir),
        as_of,
        resume=True,
    )
    rows = [
        (name, outcome.written_in_run, outcome.row_count)
        for name, outcome in report.outcomes.items()
        if outcome.spec.materialization == "table"
    ]
    return create_small_dataframe(
        spark, rows, "model_name string, written_in_run int, row_count bigint"
    )


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2025, 11, 1), date(2026, 2, 1)),
    as_of: date = FEED_END,
) -> DataFrame:
    """Refresh all ten tables as of the day before each cutoff, then at ``as_of``, and return each run's reports."""
    warehouse = resolve_output_warehouse(spark, output_dir, RefreshedWarehouse)
    mrr_columns = [
        f"{component}_mrr" for component in ("beginning", *MOVEMENT_TYPES, "ending")
    ]
    count_columns = [
        f"{group}_accounts" for group in ("total", "healthy", "at_risk", "critical")
    ]
    reports = []
    for run_no, cutoff in enumerate([*cutoffs, None], start=1):
        warehouse.refresh(
            ParquetSources(spark, source_dir),
            cutoff - timedelta(days=1) if cutoff else as_of,
            cutoff,
        )
        revenue_df = warehouse.read("reporting_mrr_summary").select(
            "report_month", "active_accounts", *mrr_columns
        )
        health_df = warehouse.read("reporting_account_health_summary")
        health_df = health_df.select(
            "report_month", *count_columns, "avg_health_score", "median_health_score"
        )
        reports.append(
            prepend_literal_columns(
                revenue_df.join(health_df, "report_month", "full"), run_no=run_no
            )
        )
    return union_all(reports)


def publish_staging_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the five staging models as temporary views and profile their columns."""
    models = open_models(spark, source_dir)
    views = {spec.name: models.get(spec.name) for spec in STAGING_MODELS}
    for name, view_df in views.items():
        view_df.createOrReplaceTempView(name)
    return profile_columns(views)


def stg_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return accounts with their plan and seats at signup."""
    return open_models(spark, source_dir).stg_accounts


def stg_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return subscriptions with an active flag."""
    return open_models(spark, source_dir).stg_subscriptions


def stg_feature_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return deduplicated usage records, keeping the row with the latest date for each."""
    return open_models(spark, source_dir).stg_feature_usage


def stg_support_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return raw support tickets without the load timestamp."""
    return open_models(spark, source_dir).stg_support_tickets


def stg_churn_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return raw churn events without the load timestamp."""
    return open_models(spark, source_dir).stg_churn_events


def dim_accounts(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Materialize accounts with their subscription summary, churn summary and lifetime."""
    return _store("dim_accounts", spark, source_dir, output_dir, as_of)


def fct_subscriptions(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Materialize subscriptions with account details, duration and status."""
    return _store("fct_subscriptions", spark, source_dir, output_dir, as_of)


def fct_feature_usage(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Materialize deduplicated usage records with their account and duration in minutes."""
    return _store("fct_feature_usage", spark, source_dir, output_dir)


def fct_support_tickets(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Materialize tickets with their month and resolution speed tier."""
    return _store("fct_support_tickets", spark, source_dir, output_dir)


def fct_churn_events(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Materialize churn events with account details, churn month and time since signup."""
    return _store("fct_churn_events", spark, source_dir, output_dir)


def monthly_subscription_spine(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Materialize one row per paid subscription per month, partitioned by month."""
    return _store("monthly_subscription_spine", spark, source_dir, output_dir, as_of)


def fct_account_health_scorecard(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Materialize each account's usage and support metrics, health score and tier, partitioned by month."""
    return _store("fct_account_health_scorecard", spark, source_dir, output_dir)


def reporting_mrr_waterfall(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Materialize monthly MRR movements: new, expansion, reactivation, contraction and churn."""
    waterfall_df = _store(
        "reporting_mrr_waterfall", spark, source_dir, output_dir, as_of
    )
    return waterfall_df.orderBy("report_month", "movement_type")


def reporting_mrr_summary(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Materialize the monthly revenue report: beginning MRR, five movements, ending MRR, growth and churn rates."""
    return _store(
        "reporting_mrr_summary", spark, source_dir, output_dir, as_of
    ).orderBy("report_month")


def reporting_account_health_summary(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Materialize the monthly account distribution by health tier, with the score's mean, median and range."""
    summary_df = _store(
        "reporting_account_health_summary", spark, source_dir, output_dir
    )
    return summary_df.orderBy(asc_nulls_last("report_month"))


def cluster_usage_by_date(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    only_month: date | None = None,
) -> DataFrame:
    """Write the usage fact partitioned by month, or overwrite just ``only_month``, and summarize each partition."""
    usage_df = open_models(spark, source_dir).fct_feature_usage
    usage_table = DatePartitionedUsage(
        spark, f"{resolve_output_dir(spark, output_dir)}/usage_by_date"
    )
    if only_month:
        usage_table.replace_month(only_month, usage_df)
    else:
        usage_table.replace(usage_df)
    return aggregate_usage_by_month(usage_table.read())


def _store(
    name: str,
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute one model directly from the sources, overwrite its table and read it back."""
    warehouse = resolve_output_warehouse(spark, output_dir)
    return warehouse.publish(name, open_models(spark, source_dir, as_of).get(name))
