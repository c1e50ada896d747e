"""Forecasting MRR per industry."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tallyfall.functions.dates import month_start
from tallyfall.functions.frames import coalesce_unknown
from tallyfall.functions.intervals import explode_months, aggregate_intervals
from tallyfall.functions.joins import lookup_join
from tallyfall.functions.numbers import MONEY_TYPE, coalesce_zero


def compute_industry_mrr(terms: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate MRR by industry and month, keeping only rows with positive MRR."""
    valid_terms = terms.filter("account_id is not null")
    joined = lookup_join(
        valid_terms,
        accounts.select("account_id", "industry"),
        ["account_id"],
        spread_by="subscription_id",
    )
    intervals = aggregate_intervals(
        joined.withColumn("industry", coalesce_unknown("industry")),
        ["industry"],
        mrr=col("mrr_amount"),
    )
    return explode_months(intervals.filter("mrr > 0")).select(
        "industry", "report_month", col("mrr").cast(MONEY_TYPE)
    )


def forecast_mrr(
    series: DataFrame,
    origin: date,
    horizon_months: int = 6,
    lookbacks: Sequence[int] = (12, 24),
) -> DataFrame:
    """Forecast each industry that has MRR in the ``origin`` month with the drift method, ignoring later data.

    Subscription revenue grows roughly linearly. An industry's own drift, averaged over the lookbacks,
    is noisy because it is sensitive to individual accounts, so it is blended equally with the industry's
    share of the overall drift.
    """
    history = series.filter(col("report_month") <= origin)
    history_months = history.agg(count_distinct("report_month")).scalar()

    def lagged_mrr(lag_months: int) -> Column:
        in_month = col("report_month") == month_start(origin, -lag_months)
        return coalesce_zero(F.sum(when(in_month, col("mrr")))).cast("double")

    levels = history.groupBy("industry").agg(
        *(lagged_mrr(lag).alias(f"back_{lag}") for lag in (0, *lookbacks))
    )
    slopes = (
        expr(f"back_0 - back_{lag}") / least(lit(lag), history_months)
        for lag in lookbacks
    )
    trends = levels.select(
        "industry",
        col("back_0").alias("level"),
        (sum(slopes) / len(lookbacks)).alias("drift"),
    )
    growth_rate = trends.agg(try_divide(F.sum("drift"), F.sum("level"))).scalar()
    blended_drift = (col("drift") + col("level") * growth_rate) / 2
    return (
        trends.filter("level > 0")
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon_months))))
        .select(
            "industry",
            add_months(lit(month_start(origin)), "ahead").alias("report_month"),
            greatest(col("level") + col("ahead") * blended_drift, lit(0.0)).alias(
                "forecast_mrr"
            ),
        )
    )


def backtest(series: DataFrame, origin: date, horizon_months: int = 6) -> DataFrame:
    """Return the forecast made at ``origin`` alongside the actual MRR."""
    join_keys = ["industry", "report_month"]
    joined = forecast_mrr(series, origin, horizon_months).join(
        series, join_keys, "left"
    )
    return joined.select(
        *join_keys,
        coalesce_zero("mrr").cast(MONEY_TYPE).alias("actual_mrr"),
        "forecast_mrr",
    )
