"""Daily revenue metrics, which expose the changes and overlaps that monthly aggregates net out."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, least, lit, min_by, struct, when

from tallyfall.functions.frames import union_all
from tallyfall.functions.intervals import explode_days, aggregate_intervals
from tallyfall.functions.numbers import MONEY_TYPE, money_sum, coalesce_zero
from tallyfall.operators.spine import is_paid


def get_paid_intervals(subscriptions: DataFrame) -> DataFrame:
    """Return paid subscriptions as date intervals, dropping empty ones and those with no account or start date."""
    paid = subscriptions.filter(is_paid()).dropna(subset=["account_id", "start_date"])
    intervals = paid.withColumnsRenamed({"start_date": "starts", "end_date": "stops"})
    return intervals.filter("stops is null or starts < stops")


def compute_daily_mrr(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute MRR, paying accounts, and started and ended MRR for each day up to ``as_of``."""
    intervals = get_paid_intervals(subscriptions).select(
        "account_id", "starts", "stops", "mrr_amount"
    )
    # An account's aggregated intervals never overlap, so counting those covering a day counts distinct accounts.
    account_intervals = aggregate_intervals(
        intervals, ["account_id"], held=lit(1)
    ).filter("held > 0")
    combined = union_all(
        [intervals, account_intervals.selectExpr("starts", "stops", "1 as accounts")]
    )
    totals = aggregate_intervals(
        combined, [], mrr=col("mrr_amount"), paying_accounts=col("accounts")
    )
    started_mrr = intervals.groupBy("starts").agg(
        money_sum("mrr_amount").alias("started")
    )
    clipped = _clip_intervals(
        totals.join(started_mrr, "starts", "left").fillna(0), as_of
    )
    is_first_day = col("report_date") == col("starts")
    flows = {
        "started_mrr": col("started"),
        "ended_mrr": col("started") - col("mrr_change"),
    }
    return explode_days(clipped, "report_date").select(
        "report_date",
        col("mrr").cast(MONEY_TYPE),
        "paying_accounts",
        *(
            coalesce_zero(when(is_first_day, flow)).cast(MONEY_TYPE).alias(name)
            for name, flow in flows.items()
        ),
    )


def compute_subscription_overlaps(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute each account's covered days, overlapping days and peak number of concurrent paid subscriptions."""
    intervals = aggregate_intervals(
        _clip_intervals(get_paid_intervals(subscriptions), as_of),
        ["account_id"],
        held=lit(1),
    )
    days = datediff("stops", "starts")
    return (
        intervals.filter("held > 0")
        .groupBy("account_id")
        .agg(
            F.sum(days).cast("int").alias("covered_days"),
            coalesce_zero(F.sum(when(col("held") > 1, days)))
            .cast("int")
            .alias("overlap_days"),
            F.max("held").alias("peak_subscriptions"),
            min_by("starts", struct(-col("held"), "starts")).alias("first_peak_date"),
        )
    )


def _clip_intervals(intervals: DataFrame, last_day: date) -> DataFrame:
    clipped_end = least("stops", lit(last_day + timedelta(days=1)))
    return intervals.filter(col("starts") <= last_day).withColumn("stops", clipped_end)
