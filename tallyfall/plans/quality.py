"""Run the models' data quality checks and quarantine the staged rows that fail them."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyfall.functions.frames import create_small_dataframe
from tallyfall.operators import quarantine
from tallyfall.operators.checks import Check, count_failures, check_status
from tallyfall.plans.catalog import MODELS, ModelSpec
from tallyfall.plans.models import Models
from tallyfall.session import run_in_parallel
from tallyfall.sources.scratch import materialize
from tallyfall.sources.tables import Table


@dataclass(frozen=True)
class CheckResult:
    """The failure count for one check on a model with ``row_count`` rows."""

    model: str
    check: Check
    failures: int
    row_count: int

    def exceeds(self, max_failure_pct: float) -> bool:
        """Return whether the failure count exceeds ``max_failure_pct`` percent of the model's rows."""
        return self.failures * 100 > max_failure_pct * self.row_count

    def __str__(self) -> str:
        return f"{self.model} {self.check.label}: {self.failures} failure(s) in {self.row_count} rows"


@dataclass(frozen=True)
class QualityReport:
    """The results of a set of data quality checks."""

    results: tuple[CheckResult, ...]

    @property
    def failed(self) -> list[CheckResult]:
        """The check results with at least one failure."""
        return [result for result in self.results if result.failures]

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return not self.failed

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per check."""
        rows = [
            (result.model, result.check.name, result.check.column, result.failures)
            for result in self.results
        ]
        schema = (
            "model_name string, check_name string, column_name string, failures bigint"
        )
        return create_small_dataframe(spark, rows, schema).withColumn(
            "status", check_status("failures")
        )


def check_model(
    models: Models, spec: ModelSpec, check_kinds: tuple[type[Check], ...] = (Check,)
) -> tuple[CheckResult, ...]:
    """Run a model's checks matching ``check_kinds`` (all by default) as one Spark query returning a single row."""
    checks = [check for check in spec.checks if isinstance(check, check_kinds)]
    if not checks:
        return ()
    counts = count_failures(models.get(spec.name), checks, models.get).head()
    return tuple(
        CheckResult(spec.name, check, counts[check.label], counts["row_count"])
        for check in checks
    )


def check_models(
    spark: SparkSession, models: Models, names: Iterable[str] = MODELS
) -> QualityReport:
    """Run all checks on the named models, even if some fail. Use ``Warehouse.attach`` to validate stored tables."""
    results = run_in_parallel(
        spark, lambda name: check_model(models, MODELS[name]), names
    )
    return QualityReport(
        tuple(result for model_results in results for result in model_results)
    )


def quarantine_model(models: Models, spec: ModelSpec, root: str) -> DataFrame:
    """Split a staging view into ``<root>/clean/<name>`` and ``<root>/quarantine/<name>``; return quarantined rows."""
    models.settle(spec.name)
    staged_df = models.get(spec.name)
    raw_df = models.raw(spec.name.removeprefix("stg_"))
    clean_table, quarantine_table = (
        Table(staged_df.sparkSession, f"{root}/{subdir}/{spec.name}")
        for subdir in ("clean", "quarantine")
    )
    invalid_df = materialize(
        quarantine.find_invalid_rows(staged_df, spec.checks, models.get, raw_df),
        "offenders",
    )
    quarantine_table.replace(quarantine.get_quarantined_rows(invalid_df))
    clean_table.replace(quarantine.get_clean_rows(staged_df, invalid_df, raw_df))
    return quarantine_table.read()
