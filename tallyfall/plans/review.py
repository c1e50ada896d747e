"""Churn review: compute six analyses using only the tables of a built warehouse, and store them as tables."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from tallyfall.functions.frames import prepend_literal_columns, union_all
from tallyfall.functions.numbers import MONEY_TYPE
from tallyfall.operators import churn_analysis, leading_signs
from tallyfall.plans.models import Models
from tallyfall.plans.warehouse import StoredModels, Warehouse
from tallyfall.session import run_in_parallel
from tallyfall.sources.tables import Table, TableNotFoundError


@dataclass(frozen=True)
class Analysis:
    """The function that computes an analysis from the models, and its optional MRR and health score columns."""

    compute: Callable[[Models], DataFrame]
    mrr: str = "null"
    score: str = "null"


ANALYSES = {
    "churn_root_cause": Analysis(
        lambda models: models.churn_root_cause, score="health_score"
    ),
    "churn_drivers": Analysis(
        lambda models: churn_analysis.churn_drivers(models.churn_root_cause)
    ),
    "health_vs_downside": Analysis(
        lambda models: churn_analysis.compare_health_to_lost_mrr(
            models.reporting_account_health_summary, models.reporting_mrr_waterfall
        ),
        mrr="total_downside_mrr",
        score="avg_health_score",
    ),
    "early_warning": Analysis(
        lambda models: leading_signs.early_warning(
            models.account_monthly_mrr, models.fct_account_health_scorecard
        ),
        mrr="mrr",
        score="prior_health_score",
    ),
    "contraction_insights": Analysis(
        lambda models: leading_signs.contraction_insights(
            models.mrr_movements, models.fct_account_health_scorecard
        ),
        mrr="contraction_mrr",
        score="avg_prior_health_score",
    ),
    "expansion_validation": Analysis(
        lambda models: leading_signs.expansion_validation(
            models.mrr_movements, models.fct_account_health_scorecard
        ),
        mrr="mrr_change",
        score="prior_health_score",
    ),
}


def run_review(
    warehouse: Warehouse, output_dir: str, names: Iterable[str] = ANALYSES
) -> DataFrame:
    """Overwrite the table ``<output_dir>/<name>`` for each named analysis and return their monthly summaries.

    Uses the warehouse's reporting date and does not modify the warehouse. No analysis is written if a table
    required by any of the requested analyses is missing.
    """
    as_of = warehouse.table("fct_subscriptions").notes().get(
        "as_of"
    ) or warehouse.last_run().get("as_of")
    if not as_of:
        raise TableNotFoundError(f"No warehouse has been built at {warehouse.root}")
    models = StoredModels(warehouse, date.fromisoformat(as_of), store_shared=True)
    results = {name: ANALYSES[name].compute(models) for name in names}

    def write_and_summarize(name: str) -> DataFrame:
        table = Table(warehouse.spark, f"{output_dir}/{name}")
        table.replace(results[name], as_of=as_of)
        grouped_by_month = table.read().groupBy("report_month")
        summary_df = grouped_by_month.agg(
            count("*").alias("row_count"),
            F.sum(expr(ANALYSES[name].mrr)).cast(MONEY_TYPE).alias("mrr_total"),
            avg(expr(ANALYSES[name].score).cast("double")).alias("mean_score"),
        )
        return prepend_literal_columns(summary_df, analysis_name=name)

    return union_all(run_in_parallel(warehouse.spark, write_and_summarize, results))
