"""Health tier forecasts from a Markov chain over observed monthly transitions."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import add_months, col, lead, when

from tallyfall.functions.frames import create_small_dataframe
from tallyfall.operators.health import HEALTH_TIERS, health_tier_or_default
from tallyfall.operators.revenue import ACCOUNT_MONTH_KEY

LAPSED = "lapsed"
STATES = (*HEALTH_TIERS, LAPSED)


def count_state_transitions(
    account_mrr: DataFrame, scorecard: DataFrame, cutoff: date
) -> DataFrame:
    """Count paying accounts' transitions from each tier to the next month's state, for months before ``cutoff``."""
    account_window = Window.partitionBy("account_id").orderBy("report_month")
    is_retained = lead("report_month").over(account_window) == add_months(
        "report_month", 1
    )
    return (
        account_mrr.join(scorecard, ACCOUNT_MONTH_KEY, "left")
        .withColumn("from_state", health_tier_or_default())
        .withColumn(
            "to_state",
            when(is_retained, lead("from_state").over(account_window)).otherwise(
                LAPSED
            ),
        )
        .filter(col("report_month") < cutoff)
        .groupBy("from_state", "to_state")
        .count()
    )


def forecast_state_probabilities(
    transitions: DataFrame, horizon_months: int = 24
) -> DataFrame:
    """Return the probability of each state after 1 to ``horizon_months`` steps from each observed tier.

    States with no outgoing transitions are absorbing. Only the counts, at most twenty, are collected to the driver.
    """
    counts = np.zeros((len(STATES), len(STATES)))
    for from_state, to_state, count in transitions.collect():
        counts[STATES.index(from_state), STATES.index(to_state)] = count
    is_observed = counts.any(axis=1)
    counts += np.diag(~is_observed)
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    rows, probabilities = [], np.eye(len(STATES))
    for months_ahead in range(1, horizon_months + 1):
        probabilities = probabilities @ transition_matrix
        rows += [
            (STATES[start], months_ahead, *probabilities[start].tolist())
            for start in np.flatnonzero(is_observed)
        ]
    schema = "start_tier string, months_ahead int, " + ", ".join(
        f"p_{state} double" for state in STATES
    )
    return create_small_dataframe(transitions.sparkSession, rows, schema)
