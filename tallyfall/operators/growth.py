"""Growth efficiency metrics: unit economics and trial conversion."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    expr,
    greatest,
    isnotnull,
    lit,
    try_divide,
    when,
)

from tallyfall.functions.dates import month_index, trunc_to_month
from tallyfall.functions.frames import coalesce_unknown
from tallyfall.functions.medians import build_histogram, histogram_median
from tallyfall.functions.numbers import coalesce_zero
from tallyfall.operators.spine import is_paid


def compute_unit_economics(
    movements: DataFrame, ending_mrr: DataFrame, as_of: date, window_months: int = 12
) -> DataFrame:
    """Compute monthly MRR per account, plus lapse rate, quick ratio and lifetime value over a trailing window.

    The lapse rate is the monthly share of paying accounts that stop paying, with or without a churn event. The quick
    ratio is MRR gained divided by MRR lost. Lifetime value is the revenue of an average account until it lapses.
    """
    flows = movements.groupBy("report_month").agg(
        count_if(col("current_mrr") == 0).alias("lapsed"),
        F.sum(greatest("mrr_change", lit(0))).alias("gained"),
        F.sum(greatest(-col("mrr_change"), lit(0))).alias("lost"),
    )

    def trailing_sum(column: str, lag: int = 0) -> Column:
        window = Window.orderBy("month_no").rangeBetween(1 - window_months - lag, -lag)
        return coalesce_zero(F.sum(column).over(window)).cast("double")

    return (
        ending_mrr.filter(col("report_month") <= as_of)
        .join(flows, "report_month", "left")
        .withColumn("month_no", month_index("report_month"))
        .select(
            "report_month",
            "active_accounts",
            expr("double(ending_mrr) / active_accounts").alias("mrr_per_account"),
            try_divide(
                trailing_sum("lapsed"), trailing_sum("active_accounts", lag=1)
            ).alias("lapse_rate"),
            try_divide(trailing_sum("gained"), trailing_sum("lost")).alias(
                "quick_ratio"
            ),
        )
        .withColumn("lifetime_value", try_divide("mrr_per_account", "lapse_rate"))
    )


def compute_trial_conversion(
    subscriptions: DataFrame, accounts: DataFrame, as_of: date, window_days: int = 60
) -> DataFrame:
    """Compute the trial conversion rate and median days to convert by first trial month and referral source.

    Excludes accounts that paid before their first trial or whose conversion window is still open at ``as_of``.
    """
    first_dates = subscriptions.groupBy("account_id").agg(
        F.min(when(col("is_trial"), col("start_date"))).alias("first_trial"),
        F.min(when(is_paid(), col("start_date"))).alias("first_paid"),
    )
    days_to_convert = datediff("first_paid", "first_trial")
    trials = (
        first_dates.filter(
            "account_id is not null and (first_paid is null or first_paid >= first_trial)"
        )
        .filter(col("first_trial") <= as_of - timedelta(days=window_days))
        .join(accounts, "account_id", "left")
        .select(
            trunc_to_month("first_trial").alias("trial_month"),
            coalesce_unknown("referral_source"),
            when(days_to_convert <= window_days, days_to_convert).alias("days"),
        )
    )
    group_keys = ["trial_month", "referral_source"]
    converted_count = coalesce_zero(F.sum(when(isnotnull("days"), col("rows"))))
    return (
        build_histogram(trials, group_keys, "days")
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("trial_accounts"),
            converted_count.alias("converted_accounts"),
            (converted_count / F.sum("rows")).alias("conversion_rate"),
            histogram_median("days").alias("median_days_to_convert"),
        )
    )
