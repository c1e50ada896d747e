"""Default dates, inputs and outputs for queries called with only a Spark session and a source directory."""

from datetime import date
from typing import TypeVar

from pyspark.sql import SparkSession

from tallyfall.plans.models import Models
from tallyfall.plans.refresh import open_warehouse
from tallyfall.plans.warehouse import StoredModels, Warehouse
from tallyfall.sources.raw import ParquetSources
from tallyfall.sources.scratch import new_scratch_dir

# The extract date and the end date of the subsequent change feed. Reports take their date as an argument
# and never read the system clock, so reruns are reproducible.
AS_OF = date(2025, 12, 15)
FEED_END = date(2026, 3, 15)

Kind = TypeVar("Kind", bound=Warehouse)


def open_models(
    spark: SparkSession,
    source_dir: str,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None,
) -> Models:
    """Return models backed by raw Parquet tables, or only by warehouse tables if ``warehouse_dir`` is set."""
    if warehouse_dir:
        return StoredModels(open_warehouse(spark, warehouse_dir), as_of)
    return Models(ParquetSources(spark, source_dir), as_of)


def resolve_output_warehouse(
    spark: SparkSession, output_dir: str | None, warehouse_cls: type[Kind] = Warehouse
) -> Kind:
    """Return the warehouse at ``output_dir``, defaulting to a new scratch warehouse with no SQL names registered."""
    return (
        warehouse_cls(spark, output_dir)
        if output_dir
        else warehouse_cls(spark, resolve_output_dir(spark, None), sql_prefix=None)
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new directory in the shared scratch space."""
    return output_dir or new_scratch_dir(spark, "output")
