"""Monthly batch scoring with a previously fitted churn model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, when

from tallyfall.functions.dates import month_start
from tallyfall.functions.ranks import with_rank
from tallyfall.learning.features import (
    LABEL_COLUMN,
    MAX_HORIZON_MONTHS,
    build_labelled_features,
)
from tallyfall.learning.logistic import LogisticModel
from tallyfall.operators.revenue import ACCOUNT_MONTH_KEY
from tallyfall.plans.models import Models
from tallyfall.plans.warehouse import StoredModels, Warehouse
from tallyfall.sources.scratch import materialize
from tallyfall.sources.tables import Table


def build_churn_examples(models: Models, months: Sequence[date]) -> DataFrame:
    """Build labelled features for the given months, reading only the scorecard date range they need."""
    report_month = col("report_month")
    in_range = report_month.between(
        month_start(min(months), 1 - MAX_HORIZON_MONTHS), max(months)
    )
    account_mrr = models.account_monthly_mrr.filter(report_month.isin(months))
    return build_labelled_features(
        account_mrr,
        models.fct_account_health_scorecard.filter(in_range),
        models.mrr_movements,
        "churn",
    )


def churn_scores(examples: DataFrame, model: LogisticModel, as_of: date) -> DataFrame:
    """Predict each example's churn probability. ``churned_next_month`` is null until the following month has ended."""
    return examples.select(
        *ACCOUNT_MONTH_KEY,
        "mrr",
        model.probability().alias("churn_probability"),
        when(col("report_month") < month_start(as_of, -1), col(LABEL_COLUMN)).alias(
            "churned_next_month"
        ),
    )


def score_months(
    model_dir: str,
    warehouse: Warehouse,
    as_of: date,
    months: Sequence[date],
    scores_dir: str,
) -> DataFrame:
    """Rank paying accounts by risk for the given months, overwrite those partitions, and return the new scores.

    Reads only tables that are already built. The model is not retrained, and the job fails if it does not exist.
    """
    months = [month_start(month) for month in months]
    model = LogisticModel.load(Table(warehouse.spark, model_dir))
    examples = build_churn_examples(StoredModels(warehouse, as_of), months)
    scores = materialize(churn_scores(examples, model, as_of), "churn-scores")
    ranked = with_rank(
        scores,
        "risk_rank",
        "report_month",
        desc("churn_probability"),
        asc("account_id"),
    )
    columns = [
        *ACCOUNT_MONTH_KEY,
        "mrr",
        "churn_probability",
        "risk_rank",
        "churned_next_month",
    ]
    scores_table = Table(warehouse.spark, scores_dir, partition_by="report_month")
    scores_table.replace_partitions(months, ranked.select(*columns))
    return scores_table.read().filter(col("report_month").isin(months))
