"""Queries that ingest CSV exports into raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfall.plans.revenue_job import run_revenue_job
from tallyfall.queries.defaults import (
    AS_OF,
    resolve_output_dir,
    resolve_output_warehouse,
)
from tallyfall.session import run_in_parallel
from tallyfall.sources.csv_folders import export_csv, load_csv
from tallyfall.sources.csv_lines import CsvLineLoader
from tallyfall.sources.raw import ParquetSources
from tallyfall.sources.schemas import SOURCE_NAMES
from tallyfall.sources.scratch import new_scratch_dir
from tallyfall.sources.tables import Table


def load_csv_sources(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load CSV lines from all five sources into typed raw tables and report each line's load status."""
    loader = CsvLineLoader(spark, resolve_output_dir(spark, output_dir))
    loader.load(ParquetSources(spark, source_dir).read("csv_lines"))
    return loader.receipts()


def csv_to_mrr_summary(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build, write and validate the monthly MRR summary from CSV lines."""
    warehouse = resolve_output_warehouse(spark, output_dir)
    run_revenue_job(
        ParquetSources(spark, source_dir).read("csv_lines"), warehouse, as_of
    )
    return warehouse.table("reporting_mrr_summary").read().orderBy("report_month")


def csv_round_trip(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the five sources as CSV, bulk-load them into raw tables and return the loaded churn events."""
    sources = ParquetSources(spark, source_dir)
    export_dir = new_scratch_dir(spark, "csv")
    root = resolve_output_dir(spark, output_dir)
    tables = {name: Table(spark, f"{root}/raw/{name}") for name in SOURCE_NAMES}

    def export_and_load(name: str) -> None:
        export_csv(sources.read(name), name, f"{export_dir}/{name}")
        load_csv(name, f"{export_dir}/{name}", tables[name])

    run_in_parallel(spark, export_and_load, SOURCE_NAMES)
    return tables["churn_events"].read()
