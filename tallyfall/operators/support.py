"""Support ticket metrics by the plan in effect at submission, and for the period leading up to churn.

Both use a range join of days to date intervals within an account. Each side is first reduced to distinct days
or intervals and binned by date, so join fan-out is bounded by the date range rather than by account size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    least,
    struct,
    try_divide,
    unix_date,
)

from tallyfall.functions.frames import coalesce_unknown
from tallyfall.functions.intervals import split_into_bins, day_bin
from tallyfall.functions.joins import lookup_join, force_shuffle_join
from tallyfall.functions.medians import build_histogram, histogram_median
from tallyfall.operators.daily import get_paid_intervals

ACCOUNT_DAY_KEY = ["account_id", "day"]

_RANGE_JOIN_BIN_DAYS = 64


def with_submission_day(tickets: DataFrame) -> DataFrame:
    """Add each ticket's submission date as ``day``."""
    return tickets.withColumn("day", col("submitted_at").cast("date"))


def get_effective_plans(account_days: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the tier of the most recently started paid subscription covering each account and ``day``, if any."""
    last_day = account_days.agg(F.max("day")).scalar()
    precedence = struct(
        -unix_date("starts"), "subscription_id", coalesce_unknown("plan_tier")
    )
    terms = get_paid_intervals(subscriptions).select(
        "account_id",
        "starts",
        least("stops", date_add(last_day, 1)).alias("stops"),
        precedence.alias("plan"),
    )
    binned_terms = (
        split_into_bins(terms, _RANGE_JOIN_BIN_DAYS)
        .groupBy("account_id", "block", "starts", "stops")
        .agg(F.min("plan").alias("plan"))
    )
    return (
        _range_join_days(account_days.select(*ACCOUNT_DAY_KEY).distinct(), binned_terms)
        .groupBy("account_id", "block", "day")
        .agg(F.min("plan")["plan_tier"].alias("plan_tier"))
        .drop("block")
    )


def aggregate_support_by_plan(
    tickets: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Aggregate handling times, escalations and satisfaction of distinct tickets by priority and plan at submission."""
    hours_column = "resolution_time_hours"
    avg_aliases = {
        "first_response_time_minutes": "avg_first_response_minutes",
        "satisfaction_score": "avg_satisfaction_score",
    }
    ticket_rows = with_submission_day(tickets).select(
        "ticket_id",
        *ACCOUNT_DAY_KEY,
        coalesce_unknown("priority"),
        "escalation_flag",
        hours_column,
        *avg_aliases,
    )
    plans = get_effective_plans(ticket_rows, subscriptions)
    enriched = lookup_join(
        ticket_rows.distinct(),
        plans,
        ACCOUNT_DAY_KEY,
        spread_by="ticket_id",
        probe=ticket_rows,
    )
    group_keys = ["plan_tier", "priority"]
    resolution_histogram = build_histogram(
        enriched.fillna({"plan_tier": "none"}),
        group_keys,
        hours_column,
        count_if("escalation_flag").alias("escalations"),
        *(F.sum(column).alias(f"{column}_total") for column in avg_aliases),
        *(count(column).alias(f"{column}_count") for column in avg_aliases),
    )
    return resolution_histogram.groupBy(*group_keys).agg(
        F.sum("rows").alias("ticket_count"),
        F.sum("escalations").alias("escalation_count"),
        histogram_median(hours_column).cast("double").alias("median_resolution_hours"),
        *(
            try_divide(
                F.sum(f"{column}_total").cast("double"), F.sum(f"{column}_count")
            ).alias(name)
            for column, name in avg_aliases.items()
        ),
    )


def aggregate_tickets_before_churn(
    churn_days: DataFrame, tickets: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Aggregate each account's tickets over the lookback window ending on each ``churn_date``.

    Windows without tickets are omitted. ``tickets`` must already be deduplicated.
    """
    churn_keys = churn_days.select("account_id", "churn_date").distinct()
    intervals = churn_keys.withColumns(
        {
            "starts": date_sub("churn_date", lookback_days),
            "stops": date_add("churn_date", 1),
        }
    )
    agg_exprs = [
        F.sum("ticket_count").alias("ticket_count"),
        F.sum("escalation_count").alias("escalation_count"),
        F.min("lowest_satisfaction").alias("lowest_satisfaction"),
        F.max("last_submitted_at").alias("last_submitted_at"),
    ]
    ticket_metrics = with_submission_day(tickets).selectExpr(
        *ACCOUNT_DAY_KEY,
        "1 as ticket_count",
        "int(escalation_flag is true) as escalation_count",
        "satisfaction_score as lowest_satisfaction",
        "submitted_at as last_submitted_at",
    )
    matched = _range_join_days(
        ticket_metrics.groupBy(*ACCOUNT_DAY_KEY).agg(*agg_exprs),
        split_into_bins(intervals, _RANGE_JOIN_BIN_DAYS),
    )
    return matched.groupBy("account_id", "churn_date").agg(*agg_exprs)


def _range_join_days(account_days: DataFrame, binned_intervals: DataFrame) -> DataFrame:
    binned_days = account_days.withColumn("block", day_bin("day", _RANGE_JOIN_BIN_DAYS))
    return binned_days.join(
        force_shuffle_join(binned_intervals), ["account_id", "block"]
    ).filter("starts <= day and day < stops")
