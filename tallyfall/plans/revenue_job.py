"""End-to-end revenue job: ingest CSV lines, then build, store and validate the MRR summary."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from tallyfall.operators.checks import NoNegativeMrr, WaterfallBalances
from tallyfall.plans.build import build
from tallyfall.plans.quality import QualityReport
from tallyfall.plans.warehouse import Warehouse
from tallyfall.sources.csv_lines import CsvLineLoader

log = logging.getLogger(__name__)


def run_revenue_job(
    csv_lines_df: DataFrame, warehouse: Warehouse, as_of: date
) -> QualityReport:
    """Load the required sources, build the MRR summary and its dependencies, and run the two revenue checks.

    Raw tables and rejected lines are stored alongside the models. The check results are stored and returned.
    """
    loader = CsvLineLoader(
        warehouse.spark, warehouse.root, ["accounts", "subscriptions", "churn_events"]
    )
    loader.load(csv_lines_df)
    check_kinds = (WaterfallBalances, NoNegativeMrr)
    report = build(
        loader,
        warehouse,
        as_of,
        targets=["reporting_mrr_summary"],
        check_kinds=check_kinds,
    )
    for result in report.quality.results:
        log.log(logging.WARNING if result.failures else logging.INFO, "%s", result)
    return report.quality
