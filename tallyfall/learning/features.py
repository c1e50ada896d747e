"""Month-end features of paying accounts, used to predict the following month's outcome."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    log1p,
    try_divide,
    when,
)

from tallyfall.functions.dates import month_index, calendar_months_between
from tallyfall.functions.frames import union_all
from tallyfall.functions.numbers import coalesce_zero
from tallyfall.operators.health import NO_ACTIVITY
from tallyfall.operators.leading_signs import with_next_movement
from tallyfall.operators.revenue import ACCOUNT_MONTH_KEY

LABEL_COLUMN = "moved_next_month"

# Behaviour is aggregated over the current month and over the trailing quarter, which includes that month.
_HORIZON_MONTHS = {"month": 1, "quarter": 3}
MAX_HORIZON_MONTHS = max(_HORIZON_MONTHS.values())
_BEHAVIOUR_METRICS_BY_CAUSE = {
    "low_engagement": ("idle", "events", "uses_per_event"),
    "errors": ("errors_per_event",),
    "poor_support": ("tickets", "escalations", "rating"),
}

# Averages are centred on these typical values, so that missing averages can be imputed as 0.
_BASELINE_USES_PER_EVENT = 50
_BASELINE_RATING = 3.5

FEATURES_BY_CAUSE = {
    cause: [f"{horizon}_{metric}" for horizon in _HORIZON_MONTHS for metric in metrics]
    for cause, metrics in _BEHAVIOUR_METRICS_BY_CAUSE.items()
}
FEATURES = [
    "size",
    "subscriptions",
    "tenure",
    *(name for names in FEATURES_BY_CAUSE.values() for name in names),
]


def build_account_features(
    account_mrr: DataFrame, scorecard: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return ``mrr``, ``health_tier``, the ``FEATURES`` and any ``extra_columns`` per paying account and month.

    Every window ends at the row's own month to prevent leakage from future data.
    """
    timeline = union_all([account_mrr, scorecard.filter("report_month is not null")])
    account_window = Window.partitionBy("account_id").orderBy("month_no")
    behaviour_columns = (
        feature.alias(f"{horizon}_{name}")
        for horizon, months in _HORIZON_MONTHS.items()
        for name, feature in _behaviour_features(
            account_window.rangeBetween(1 - months, 0)
        ).items()
    )
    tier = coalesce(
        F.max("health_tier").over(account_window.rangeBetween(0, 0)), lit(NO_ACTIVITY)
    )
    return (
        timeline.withColumn("month_no", month_index("report_month"))
        .select(
            *ACCOUNT_MONTH_KEY,
            "mrr",
            tier.alias("health_tier"),
            _log_scale(col("mrr")).alias("size"),
            _log_scale(col("subscription_count")).alias("subscriptions"),
            _log_scale(
                calendar_months_between("first_active_month", "report_month")
            ).alias("tenure"),
            *behaviour_columns,
            *extra_columns,
        )
        .filter("mrr is not null")
    )


def with_label(
    features: DataFrame, movements: DataFrame, movement_type: str
) -> DataFrame:
    """Add a boolean label for whether the account has a movement of the given type in the following month."""
    labelled = with_next_movement(features, movements, movement_type)
    return labelled.withColumn(LABEL_COLUMN, isnotnull("next_change")).drop(
        "next_change"
    )


def build_labelled_features(
    account_mrr: DataFrame,
    scorecard: DataFrame,
    movements: DataFrame,
    movement_type: str,
) -> DataFrame:
    """Build labelled account features. The label is joined first to avoid shuffling the wide feature rows."""
    return build_account_features(
        with_label(account_mrr, movements, movement_type), scorecard, LABEL_COLUMN
    )


def _behaviour_features(window: WindowSpec) -> dict[str, Column]:
    def rolling_sum(column: str) -> Column:
        return F.sum(column).over(window)

    event_count = coalesce_zero(rolling_sum("feature_events"))
    log_avg_uses = _log_scale(try_divide(rolling_sum("total_usage_count"), event_count))
    return {
        "idle": (event_count == 0).cast("double"),
        "events": _log_scale(event_count),
        "uses_per_event": when(
            event_count > 0, log_avg_uses - math.log1p(_BASELINE_USES_PER_EVENT)
        ).otherwise(0.0),
        "errors_per_event": _log_scale(
            try_divide(rolling_sum("total_error_count"), event_count)
        ),
        "tickets": _log_scale(rolling_sum("support_tickets_count")),
        "escalations": _log_scale(rolling_sum("escalation_count")),
        "rating": coalesce_zero(
            expr("avg(double(avg_satisfaction_score))").over(window) - _BASELINE_RATING
        ),
    }


def _log_scale(value: Column) -> Column:
    """Apply log1p to limit the influence of outliers on the fit. Null and negative values are treated as 0."""
    return log1p(greatest(value, lit(0)))
