"""Next-month churn and expansion propensity models for paying accounts, with risk attribution."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from tallyfall.functions.frames import create_small_dataframe
from tallyfall.functions.joins import force_shuffle_join
from tallyfall.functions.numbers import coalesce_zero
from tallyfall.learning.features import (
    FEATURES_BY_CAUSE,
    FEATURES,
    LABEL_COLUMN,
    with_label,
)
from tallyfall.learning.logistic import LogisticModel
from tallyfall.operators.health import SCORE_COMPONENTS
from tallyfall.operators.revenue import ACCOUNT_MONTH_KEY
from tallyfall.sources.scratch import materialize


def fit_propensity(
    examples: DataFrame, training_cutoff: date, ridge: float = 1e-4
) -> LogisticModel:
    """Fit a propensity model on the labelled account features of the months before ``training_cutoff``."""
    return LogisticModel.fit(
        examples.filter(col("report_month") < training_cutoff),
        FEATURES,
        LABEL_COLUMN,
        ridge,
    )


def explain_risk(features: DataFrame, model: LogisticModel) -> DataFrame:
    """Attribute each account's churn risk to low engagement, errors and poor support.

    A cause's effect is its features' contribution to the log odds relative to an average account, which for a
    linear model is exactly its Shapley value. Shares are the positive effects, normalised to sum to 1.
    If no effect is positive, all shares are 0 and ``main_cause`` is ``"none"``.
    """
    positive_effects = {
        cause: greatest(f"{cause}_effect", lit(0.0)) for cause in FEATURES_BY_CAUSE
    }
    total = sum(positive_effects.values())
    max_effect = greatest(*positive_effects.values())
    main_cause = coalesce(
        when(max_effect == 0, "none"),
        *(
            when(effect == max_effect, cause)
            for cause, effect in positive_effects.items()
        ),
    )
    return features.select(
        *ACCOUNT_MONTH_KEY,
        "mrr",
        model.probability().alias("churn_probability"),
        *(
            model.effect(names).alias(f"{cause}_effect")
            for cause, names in FEATURES_BY_CAUSE.items()
        ),
    ).withColumns(
        {
            **{
                f"{cause}_share": coalesce_zero(try_divide(effect, total))
                for cause, effect in positive_effects.items()
            },
            "main_cause": main_cause,
        }
    )


def health_weight_fit(
    rescaled: DataFrame,
    account_mrr: DataFrame,
    movements: DataFrame,
    training_cutoff: date,
    ridge: float = 5e-5,
) -> DataFrame:
    """Fit a logistic regression of paying accounts' next-month churn on the four health score components.

    Returns one row per component and one for the intercept, or no rows unless both classes are present.
    """
    history = rescaled.filter(col("report_month") < training_cutoff)
    paying = history.join(force_shuffle_join(account_mrr), ACCOUNT_MONTH_KEY)
    examples = materialize(
        with_label(paying, movements, "churn").select(*SCORE_COMPONENTS, LABEL_COLUMN),
        "health-terms",
    )
    model = LogisticModel.fit(
        examples, SCORE_COMPONENTS, LABEL_COLUMN, ridge, tolerance=1e-10
    )
    rows = []
    if 0 < model.positives < model.observations:
        margin = when(col(LABEL_COLUMN), 1).otherwise(-1) * model.log_odds()
        log_loss = examples.agg(avg(log1p(exp(-margin)))).head()[0]
        objective = log_loss + ridge * sum(
            weight**2 for weight in model.weights.values()
        )
        weights = {"intercept": model.intercept, **model.weights}
        rows = [
            (term, weight, model.observations, objective)
            for term, weight in weights.items()
        ]
    schema = "term string, weight double, observations bigint, objective double"
    return create_small_dataframe(rescaled.sparkSession, rows, schema)
