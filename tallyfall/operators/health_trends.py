"""Health trends: tier transitions, signup cohorts and accounts with declining activity."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tallyfall.functions.dates import (
    month_index,
    trunc_to_month,
    calendar_months_between,
)
from tallyfall.functions.frames import union_all
from tallyfall.functions.numbers import coalesce_zero
from tallyfall.operators.health import CRITICAL, NO_ACTIVITY
from tallyfall.operators.revenue import ACCOUNT_MONTH_KEY


def count_tier_transitions(scorecard: DataFrame, as_of: date) -> DataFrame:
    """Count accounts per month and tier transition. Inactive months are treated as ``no_activity``."""
    account_window = Window.partitionBy("account_id").orderBy("report_month")
    previous_month = add_months("report_month", -1)
    next_month = add_months("report_month", 1)
    was_active = lag("report_month").over(account_window) == previous_month
    active_months = scorecard.filter(col("report_month") <= as_of).select(
        "report_month",
        when(was_active, lag("health_tier").over(account_window))
        .otherwise(NO_ACTIVITY)
        .alias("from_tier"),
        col("health_tier").alias("to_tier"),
        lead("report_month")
        .over(account_window)
        .eqNullSafe(next_month)
        .alias("stays_active"),
    )
    active_transition = struct("report_month", "from_tier", "to_tier")
    inactive_transition = struct(
        when(~col("stays_active"), next_month).alias("report_month"),
        col("to_tier").alias("from_tier"),
        lit(NO_ACTIVITY).alias("to_tier"),
    )
    from_tier_total = F.sum("account_count").over(
        Window.partitionBy("report_month", "from_tier")
    )
    return (
        active_months.select(inline(array(active_transition, inactive_transition)))
        .filter(col("report_month") <= as_of)
        .groupBy("report_month", "from_tier", "to_tier")
        .agg(count("*").alias("account_count"))
        .withColumn("transition_share", col("account_count") / from_tier_total)
    )


def aggregate_health_by_signup_cohort(
    scorecard: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute the mean score and critical account count by signup month and account age in months."""
    account_cohorts = accounts.select(
        "account_id", trunc_to_month("signup_date").alias("cohort_month")
    ).dropna()
    cohort_sizes = account_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_accounts")
    )
    cohort_health = (
        scorecard.join(account_cohorts, "account_id")
        .filter("report_month >= cohort_month")
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "report_month").alias(
                "months_since"
            ),
        )
        .agg(
            count("health_score").alias("scored_accounts"),
            count_if(col("health_tier") == CRITICAL).alias("critical_accounts"),
            avg(col("health_score").cast("double")).alias("avg_health_score"),
        )
        .filter("scored_accounts > 0")
    )
    return cohort_health.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_accounts",
        "scored_accounts",
        "critical_accounts",
        "avg_health_score",
    )


def compute_account_health_trend(
    account_mrr: DataFrame, scorecard: DataFrame, as_of: date, window_months: int = 3
) -> DataFrame:
    """Compare each paying account's trailing ``window_months`` calendar months with the preceding window.

    MRR and scorecard rows are unioned before applying range windows, so no join or gap filling is needed.
    """
    signal_columns = (
        "total_usage_count",
        "total_error_count",
        "support_tickets_count",
        "health_score",
    )
    timeline = union_all(
        [
            account_mrr.select(*ACCOUNT_MONTH_KEY, "mrr"),
            scorecard.select(*ACCOUNT_MONTH_KEY, *signal_columns),
        ]
    )
    window = Window.partitionBy("account_id").orderBy("month_no")
    recent_window = window.rangeBetween(1 - window_months, 0)
    prior_window = window.rangeBetween(1 - 2 * window_months, -window_months)
    return (
        timeline.filter(col("report_month") <= as_of)
        .withColumn("month_no", month_index("report_month"))
        .select(
            *ACCOUNT_MONTH_KEY,
            "mrr",
            coalesce_zero(F.sum("total_usage_count").over(recent_window)).alias(
                "recent_usage"
            ),
            coalesce_zero(F.sum("total_usage_count").over(prior_window)).alias(
                "earlier_usage"
            ),
            coalesce_zero(F.sum("total_error_count").over(recent_window)).alias(
                "recent_errors"
            ),
            coalesce_zero(F.sum("support_tickets_count").over(recent_window)).alias(
                "recent_tickets"
            ),
            avg(col("health_score").cast("double"))
            .over(recent_window)
            .alias("recent_health_score"),
        )
        .filter("mrr is not null")
        .withColumn(
            "usage_ratio",
            expr("if(earlier_usage > 0, recent_usage / earlier_usage, null)"),
        )
    )
