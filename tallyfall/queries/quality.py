"""Data quality queries."""

import logging
from collections.abc import Iterator
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, when

from tallyfall.functions.frames import prepend_literal_columns, union_all
from tallyfall.incremental.load_quality import LoadQualityHistory
from tallyfall.operators import checks, monitoring
from tallyfall.operators.date_ranges import find_date_violations
from tallyfall.operators.quarantine import summarize_quarantine
from tallyfall.plans.build import build
from tallyfall.plans.catalog import STAGING_MODELS, ModelSpec
from tallyfall.plans.quality import check_models, quarantine_model
from tallyfall.plans.refresh import open_warehouse
from tallyfall.queries.defaults import (
    AS_OF,
    open_models,
    resolve_output_dir,
    resolve_output_warehouse,
)
from tallyfall.session import run_in_parallel
from tallyfall.sources.schemas import RECORD_COLUMNS, get_id_column

# Date or timestamp column used to measure each source's freshness.
FRESHNESS_COLUMNS = {
    "accounts": "signup_date",
    "subscriptions": "start_date",
    "feature_usage": "loaded_at",
    "support_tickets": "loaded_at",
    "churn_events": "loaded_at",
}

# Report-only referential integrity checks: the models tolerate violations and no build depends on them.
ADVISORY_RELATIONSHIPS = (
    ("stg_support_tickets", checks.Relationship("account_id", parent="stg_accounts")),
    (
        "stg_feature_usage",
        checks.Relationship("subscription_id", parent="stg_subscriptions"),
    ),
)

Kind = TypeVar("Kind", bound=checks.Check)

log = logging.getLogger(__name__)


def quality_report(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Report failures for all 49 checks on the existing tables in ``warehouse_dir``, or on a new build if unset."""
    models = open_models(spark, source_dir, as_of)
    if warehouse_dir:
        report = check_models(
            spark, open_warehouse(spark, warehouse_dir).attach(models)
        )
    else:
        report = build(
            models.sources, resolve_output_warehouse(spark, None), as_of
        ).quality
    log.info("%d of %d checks failed", len(report.failed), len(report.results))
    return report.to_frame(spark)


def quarantine_bad_rows(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Split each staging view into clean and quarantine tables, and return quarantined records with reasons."""
    models = open_models(spark, source_dir)
    root = resolve_output_dir(spark, output_dir)

    def quarantine_and_summarize(spec: ModelSpec) -> DataFrame:
        quarantined_df = quarantine_model(models, spec, root)
        return prepend_literal_columns(
            summarize_quarantine(quarantined_df, spec.checks), model_name=spec.name
        )

    return union_all(run_in_parallel(spark, quarantine_and_summarize, STAGING_MODELS))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate IDs in each raw source, covering both exact duplicates and conflicting versions."""
    models = open_models(spark, source_dir)
    violations = []
    for name, columns in RECORD_COLUMNS.items():
        duplicates_df = checks.Unique(get_id_column(name)).repeated_values(
            models.raw(name).selectExpr(*columns)
        )
        violations.append(
            prepend_literal_columns(
                duplicates_df.withColumnRenamed(get_id_column(name), "record_id"),
                source_name=name,
            )
        )
    return union_all(violations)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find staging records with nulls in required columns."""
    models = open_models(spark, source_dir)
    violations = []
    for spec in STAGING_MODELS:
        df = models.get(spec.name)
        null_columns = (
            when(c.is_broken(), c.column)
            for c in spec.checks
            if isinstance(c, checks.NotNull)
        )
        nulls_df = df.select(
            explode(array(*null_columns)).alias("column_name"), df[0].alias("record_id")
        )
        violations.append(
            prepend_literal_columns(
                nulls_df.filter("column_name is not null"), model_name=spec.name
            )
        )
    return (
        union_all(violations)
        .groupBy("model_name", "column_name", "record_id")
        .agg(count("*").alias("row_count"))
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find categorical values in the staging views that are not in the column's accepted values."""
    models = open_models(spark, source_dir)
    violations = []
    for name, check in _staging_checks(checks.AcceptedValues):
        invalid_df = check.offenders(models.get(name)).select(
            col(check.column).alias("bad_value")
        )
        violations.append(
            prepend_literal_columns(
                invalid_df, model_name=name, column_name=check.column
            )
        )
    return (
        union_all(violations)
        .groupBy("model_name", "column_name", "bad_value")
        .agg(count("*").alias("row_count"))
    )


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find foreign keys in the staging views that reference missing accounts or subscriptions."""
    models = open_models(spark, source_dir)
    violations = []
    for name, check in (*_staging_checks(checks.Relationship), *ADVISORY_RELATIONSHIPS):
        orphan_keys_df = check.missing_values(
            models.get(name), models.get(check.parent)
        )
        violations.append(
            prepend_literal_columns(
                orphan_keys_df.toDF("missing_id", "row_count"),
                model_name=name,
                column_name=check.column,
            )
        )
    return union_all(violations)


def check_waterfall_balances(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Check that each month's beginning MRR plus net change reconciles to ending MRR within one dollar."""
    return checks.WaterfallBalances().balances(
        open_models(spark, source_dir, as_of).reporting_mrr_summary
    )


def check_no_negative_mrr(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report negative MRR in the monthly spine, which must have none, and in the upstream subscriptions."""
    models = open_models(spark, source_dir, as_of)
    return union_all(
        prepend_literal_columns(
            checks.NoNegativeMrr().totals(models.get(name)), model_name=name
        )
        for name in ("stg_subscriptions", "monthly_subscription_spine")
    )


def check_date_ranges(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find end dates that extend the reporting range, and records outside their subscription or account lifetime."""
    models = open_models(spark, source_dir)
    return find_date_violations(models.get, as_of, models.raw("feature_usage"))


def source_freshness(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report each raw source's freshness as pass, warn or error, based on the age of its latest record."""
    models = open_models(spark, source_dir)
    return union_all(
        prepend_literal_columns(
            monitoring.check_freshness(models.raw(name), column, as_of),
            source_name=name,
        )
        for name, column in FRESHNESS_COLUMNS.items()
    )


def quality_history(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Record duplicate IDs and orphaned foreign keys for a load date range (default: all) in the history table."""
    history = LoadQualityHistory(
        spark, f"{resolve_output_dir(spark, output_dir)}/audit/load_quality"
    )
    history.record(open_models(spark, source_dir).raw, first_day, last_day)
    return history.read()


def audit_churn_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each churn event's upgrade, downgrade and reactivation flags against the account's history."""
    models = open_models(spark, source_dir)
    return monitoring.audit_churn_flags(
        models.stg_churn_events, models.stg_subscriptions
    )


def _staging_checks(kind: type[Kind]) -> Iterator[tuple[str, Kind]]:
    return (
        (spec.name, check)
        for spec in STAGING_MODELS
        for check in spec.checks
        if isinstance(check, kind)
    )
