"""Data quality checks whose failures can be listed and counted. Only ``NotNull`` fails on nulls."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallyfall.functions.frames import union_all
from tallyfall.functions.numbers import MONEY_TYPE, money_sum, coalesce_zero

ModelLookup = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Check:
    """A data quality check on one column of a model."""

    name: ClassVar[str]
    column: str

    @property
    def label(self) -> str:
        """The check's name and column, which identify it within its model."""
        return f"{self.name}:{self.column}"


class RowCheck(Check, ABC):
    """A check evaluated independently on each row."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""

    def offenders(self, model: DataFrame) -> DataFrame:
        """Return the rows that fail the check."""
        return model.filter(self.is_broken())


class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    name = "not_null"

    def is_broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that each value exactly matches one of the accepted values."""

    name = "accepted_values"
    values: tuple[str, ...]

    def is_broken(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class NoNegativeMrr(RowCheck):
    """Check that MRR amounts are non-negative."""

    name = "no_negative_mrr"
    column: str = "mrr_amount"

    def is_broken(self) -> Column:
        return col(self.column) < 0

    def totals(self, model: DataFrame) -> DataFrame:
        """Return one row with the number of rows checked, the count and sum of negative amounts, and the status."""
        return model.agg(
            count("*").alias("rows_checked"),
            count_if(self.is_broken()).alias("negative_rows"),
            money_sum(when(self.is_broken(), col(self.column))).alias("negative_mrr"),
        ).withColumn("status", check_status("negative_rows"))


@dataclass(frozen=True)
class WaterfallBalances(RowCheck):
    """Check that the MRR summary reconciles: beginning MRR plus net change equals ending MRR, within a tolerance."""

    name = "waterfall_balances"
    column: str = "ending_mrr"
    tolerance: Decimal = Decimal(1)

    def is_broken(self) -> Column:
        return self._discrepancy() > self.tolerance

    def balances(self, summary: DataFrame) -> DataFrame:
        """Return the discrepancy and violation flag for each month with a non-null beginning MRR."""
        return summary.dropna(subset=["beginning_mrr"]).select(
            "report_month",
            "beginning_mrr",
            "net_mrr_change",
            self.column,
            self._discrepancy().cast(MONEY_TYPE).alias("discrepancy"),
            self.is_broken().alias("is_violation"),
        )

    def _discrepancy(self) -> Column:
        return F.abs(col(self.column) - col("beginning_mrr") - col("net_mrr_change"))


class Unique(Check):
    """Check that the column contains no duplicate values."""

    name = "unique"

    def repeated_values(self, model: DataFrame) -> DataFrame:
        """Return each duplicated value with its total and distinct row counts. One distinct row means exact duplicates."""
        versions = (
            model.dropna(subset=[self.column])
            .groupBy(*model.columns)
            .agg(count("*").alias("_rows"))
        )
        return (
            versions.groupBy(self.column)
            .agg(F.sum("_rows").alias("row_count"), count("*").alias("version_count"))
            .filter("row_count > 1")
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: every value must exist in the parent model's column of the same name."""

    name = "relationships"
    parent: str

    def missing_values(self, model: DataFrame, parent: DataFrame) -> DataFrame:
        """Return each orphaned key with its row count. Aggregating before the join avoids skew."""
        key_counts = (
            model.dropna(subset=[self.column])
            .groupBy(self.column)
            .agg(count("*").alias("row_count"))
        )
        return key_counts.join(parent.select(self.column), self.column, "left_anti")


def check_status(failure_count_col: str) -> Column:
    """Return ``pass`` when the failure count is zero and ``fail`` otherwise."""
    return when(col(failure_count_col) == 0, "pass").otherwise("fail")


def count_failures(
    model: DataFrame, checks: Sequence[Check], get_parent: ModelLookup
) -> DataFrame:
    """Return one row with the model's ``row_count`` and a failure count column named after each check's label.

    ``Unique`` counts duplicated values; other checks count failing rows. All row-level checks and the
    first uniqueness check share one scan.
    """
    agg_exprs = {"row_count": count("*")}
    agg_exprs.update(
        {
            check.label: count_if(check.is_broken())
            for check in checks
            if isinstance(check, RowCheck)
        }
    )
    partial_counts = []
    for check in checks:
        if isinstance(check, Unique):
            agg_exprs[check.label] = (count(check.column) > 1).cast("bigint")
            partial_counts.append(
                model.groupBy(check.column)
                .agg(*_alias_columns(agg_exprs))
                .drop(check.column)
            )
            agg_exprs = {}
        elif isinstance(check, Relationship):
            orphaned_keys = check.missing_values(model, get_parent(check.parent))
            partial_counts.append(
                orphaned_keys.select(col("row_count").alias(check.label))
            )
    if agg_exprs:
        partial_counts.append(model.agg(*_alias_columns(agg_exprs)))
    labels = ["row_count", *(check.label for check in checks)]
    return union_all(partial_counts).agg(
        *(coalesce_zero(F.sum(label)).alias(label) for label in labels)
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
