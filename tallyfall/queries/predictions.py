"""Machine learning and forecasting queries.

Predictive models are trained on data before the ``as_of`` year and applied to that year, so they can be
evaluated on holdout months. When ``warehouse_dir`` is set, queries read the built warehouse tables instead
of the raw tables.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfall.functions.dates import month_start
from tallyfall.learning import feedback, forecast, outlook, propensity, segments, themes
from tallyfall.learning.features import LABEL_COLUMN, build_labelled_features
from tallyfall.learning.logistic import LogisticModel
from tallyfall.learning.scoring import build_churn_examples, churn_scores, score_months
from tallyfall.operators.health import rescale_health_scores
from tallyfall.operators.revenue import ACCOUNT_MONTH_KEY
from tallyfall.plans.build import build
from tallyfall.plans.models import Models
from tallyfall.plans.refresh import open_warehouse
from tallyfall.plans.warehouse import StoredModels
from tallyfall.queries.defaults import (
    AS_OF,
    open_models,
    resolve_output_dir,
    resolve_output_warehouse,
)
from tallyfall.sources.raw import ParquetSources
from tallyfall.sources.scratch import materialize
from tallyfall.sources.tables import Table

_SCORECARD = "fct_account_health_scorecard"


def churn_prediction(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    refit: bool = True,
    months: Sequence[date] = (),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Predict each paying account's next-month churn probability, with the actual outcome where known.

    The fitted model is saved under ``output_dir``; pass ``refit=False`` to reuse it. ``months`` defaults to
    the months of the ``as_of`` year with known outcomes, or the latest three months if there are none.
    """
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    labelled_months = [
        date(as_of.year, month, 1) for month in range(1, as_of.month - 1)
    ]
    months = [month_start(day) for day in months] or labelled_months or _newest(as_of)
    model_table = Table(spark, _churn_model_dir(resolve_output_dir(spark, output_dir)))
    examples_df = _prepare_churn_examples(
        models, months, model_table if refit else None
    )
    scores_df = churn_scores(examples_df, LogisticModel.load(model_table), as_of)
    return scores_df.select(
        *ACCOUNT_MONTH_KEY, "churned_next_month", "churn_probability"
    )


def score_with_stored_model(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    fitted_on: date = AS_OF,
    as_of: date = date(2026, 1, 15),
    months: Sequence[date] = (),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rank paying accounts in ``months`` (default: the latest three) using the saved churn model.

    If ``warehouse_dir`` is not set, the required tables are built first. If ``output_dir`` has no saved model,
    one is fitted using ``fitted_on`` as the as-of date.
    """
    root = resolve_output_dir(spark, output_dir)
    warehouse = (
        open_warehouse(spark, warehouse_dir)
        if warehouse_dir
        else resolve_output_warehouse(spark, None)
    )
    if not warehouse_dir:
        required_tables = [_SCORECARD, "fct_subscriptions", "fct_churn_events"]
        build(
            ParquetSources(spark, source_dir),
            warehouse,
            as_of,
            targets=required_tables,
            check_kinds=(),
        )
    model_table = Table(spark, _churn_model_dir(root))
    if not model_table.exists():
        _fit_churn_model(StoredModels(warehouse, fitted_on), model_table)
    return score_months(
        model_table.path,
        warehouse,
        as_of,
        months or _newest(as_of),
        f"{root}/churn_scores",
    )


def expansion_propensity(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Predict each paying account's next-month expansion probability, with its health tier and actual outcome."""
    examples_df = _materialize_examples(
        open_models(spark, source_dir, as_of, warehouse_dir), "expansion"
    )
    model = propensity.fit_propensity(examples_df, _year_start(as_of))
    return _get_holdout_set(examples_df, as_of).select(
        *ACCOUNT_MONTH_KEY,
        "health_tier",
        col(LABEL_COLUMN).alias("expanded_next_month"),
        model.probability().alias("expansion_probability"),
    )


def churn_risk_explanations(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    refit: bool = True,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return churn risk and each factor's contribution for paying accounts in the last complete month.

    Uses the same model as ``churn_prediction``, saved and reused in the same way.
    """
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    model_table = Table(spark, _churn_model_dir(resolve_output_dir(spark, output_dir)))
    examples_df = _prepare_churn_examples(
        models, [_last_complete_month(as_of)], model_table if refit else None
    )
    return propensity.explain_risk(examples_df, LogisticModel.load(model_table))


def health_weight_fit(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Estimate how strongly the four health score components predict churn, to validate their manual weights."""
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    components_df = rescale_health_scores(models.fct_account_health_scorecard)
    return propensity.health_weight_fit(
        components_df,
        models.account_monthly_mrr,
        models.mrr_movements,
        _last_complete_month(as_of),
    )


def health_tier_outlook(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Forecast tier and lapse probabilities over a two-year horizon for each starting health tier."""
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    transitions = outlook.count_state_transitions(
        models.account_monthly_mrr,
        models.fct_account_health_scorecard,
        _last_complete_month(as_of),
    )
    return outlook.forecast_state_probabilities(transitions)


def risk_segments(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign accounts to five behavioural segments by engagement, reliability and support experience."""
    models = open_models(spark, source_dir, warehouse_dir=warehouse_dir)
    return segments.risk_segments(
        rescale_health_scores(models.fct_account_health_scorecard)
    )


def churn_reason_from_feedback(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Predict each churn event's reason from its free-text feedback to impute missing reason codes."""
    return feedback.predict_churn_reasons(
        open_models(spark, source_dir).raw("churn_events"), _year_start(as_of)
    )


def feedback_themes(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Extract recurring themes from churn feedback, with the lost MRR for each theme."""
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    return themes.feedback_themes(models.stg_churn_events, models.mrr_movements)


def mrr_forecast(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    horizon_months: int = 6,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Backtest the per-industry MRR forecast against actuals for the last ``horizon_months`` complete months."""
    models = open_models(spark, source_dir, as_of, warehouse_dir)
    industry_mrr_df = materialize(
        forecast.compute_industry_mrr(models.paid_terms, models.stg_accounts),
        "industry-mrr",
    )
    return forecast.backtest(
        industry_mrr_df,
        month_start(_last_complete_month(as_of), -horizon_months),
        horizon_months,
    )


def _materialize_examples(models: Models, movement_type: str) -> DataFrame:
    """Materialize labelled features once, since both training and scoring read them."""
    mrr_df = models.account_monthly_mrr
    scorecard_df = models.fct_account_health_scorecard
    return materialize(
        build_labelled_features(
            mrr_df, scorecard_df, models.mrr_movements, movement_type
        ),
        "examples",
    )


def _churn_model_dir(root: str) -> str:
    return f"{root}/models/churn"


def _fit_churn_model(models: Models, model_table: Table) -> DataFrame:
    """Fit and save the churn model, and return the examples for all months."""
    examples_df = _materialize_examples(models, "churn")
    propensity.fit_propensity(examples_df, _year_start(models.as_of)).save(model_table)
    return examples_df


def _prepare_churn_examples(
    models: Models, months: list[date], refit_table: Table | None
) -> DataFrame:
    """Return the examples for ``months``, processing the full history only when refitting the model."""
    if refit_table is None:
        return build_churn_examples(models, months)
    return _fit_churn_model(models, refit_table).filter(
        col("report_month").isin(months)
    )


def _newest(as_of: date) -> list[date]:
    return [month_start(as_of, -offset) for offset in (2, 1, 0)]


def _get_holdout_set(examples_df: DataFrame, as_of: date) -> DataFrame:
    """Return the examples in the ``as_of`` year whose following month is complete."""
    month = col("report_month")
    return examples_df.filter(
        (month >= _year_start(as_of)) & (month < _last_complete_month(as_of))
    )


def _year_start(as_of: date) -> date:
    return date(as_of.year, 1, 1)


def _last_complete_month(as_of: date) -> date:
    return month_start(as_of, -1)
