"""Deferred revenue and renewal rates, which the MRR reports do not cover."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lead,
    least,
    lit,
    pmod,
    when,
)

from tallyfall.functions.dates import (
    trunc_to_month,
    month_start,
    calendar_months_between,
)
from tallyfall.functions.frames import union_all
from tallyfall.functions.intervals import explode_months
from tallyfall.functions.numbers import MONEY_TYPE, money_sum
from tallyfall.operators.spine import is_paid

_REVENUE_FLOWS = ("billed", "recognised", "released")


def compute_deferred_revenue(terms: DataFrame, as_of: date) -> DataFrame:
    """Compute the monthly deferred revenue roll-forward from the first paid month through the ``as_of`` month.

    Annual subscriptions are billed twelve months in advance at the start and on each anniversary; all others
    are billed monthly. Any remaining prepaid balance is released in the month the subscription ends.
    Terms are pre-aggregated by date range and billing period, so after one shuffle the row count is bounded
    by the calendar range rather than the input size.
    """
    cutoff = lit(month_start(as_of, 1))
    billing_period = (
        when(col("billing_frequency") == "annual", 12).otherwise(1).alias("period")
    )
    grouped_terms = (
        terms.filter(isnotnull("account_id") & (col("starts") < cutoff))
        .groupBy("starts", least("stops", cutoff).alias("stops"), billing_period)
        .agg(F.sum("mrr_amount").alias("mrr"))
    )
    is_due = calendar_months_between("starts", "report_month") % col("period") == 0
    active_flows = explode_months(grouped_terms).select(
        "report_month",
        when(is_due, col("mrr") * col("period")).alias("billed"),
        col("mrr").alias("recognised"),
    )
    prepaid_months = pmod(-calendar_months_between("starts", "stops"), "period")
    releases = grouped_terms.filter(col("stops") < cutoff).select(
        col("stops").alias("report_month"),
        (col("mrr") * prepaid_months).alias("released"),
    )
    monthly_flows = (
        union_all([active_flows, releases])
        .groupBy("report_month")
        .agg(*(F.sum(flow).alias(flow) for flow in _REVENUE_FLOWS))
    )

    # Fill gaps in the calendar by extending each month with activity up to the next one.
    month_window = Window.orderBy("report_month")
    intervals = monthly_flows.withColumns(
        {
            "starts": col("report_month"),
            "stops": coalesce(lead("report_month").over(month_window), cutoff),
        }
    )
    flow_aggs = (
        money_sum(when(col("report_month") == col("starts"), col(flow))).alias(flow)
        for flow in _REVENUE_FLOWS
    )
    net_change = col("billed") - col("recognised") - col("released")
    closing_balance = F.sum(net_change).over(month_window)
    return (
        explode_months(intervals)
        .groupBy("report_month")
        .agg(*flow_aggs)
        .select(
            "report_month",
            (closing_balance - net_change).cast(MONEY_TYPE).alias("opening_deferred"),
            *_REVENUE_FLOWS,
            closing_balance.cast(MONEY_TYPE).alias("closing_deferred"),
        )
    )


def compute_renewal_rates(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute the MRR renewal rate for each month in which paid terms ended, up to ``as_of``.

    Retention rates are inflated by revenue that was not up for renewal; this rate excludes it. All of an
    account's terms ending on the same day count as one renewal, which is won if a paid term starts that day, so
    plan changes count too. MRR above the amount due is uplift and does not raise the rate. Terms with no
    account or an empty date range are excluded.
    """
    has_valid_range = coalesce(
        col("start_date") < col("end_date"), isnotnull("start_date")
    )
    term_events = subscriptions.filter(
        is_paid() & isnotnull("account_id") & has_valid_range
    ).selectExpr(
        "account_id",
        "stack(2, end_date, mrr_amount, null, start_date, null, mrr_amount) as (day, due, started)",
    )
    renewals = (
        term_events.filter(col("day") <= as_of)
        .groupBy("account_id", "day")
        .agg(money_sum("due").alias("due"), money_sum("started").alias("started"))
        .filter(col("due") > 0)
    )
    renewed_mrr = least("due", "started")
    monthly_renewals = renewals.groupBy(
        trunc_to_month("day").alias("report_month")
    ).agg(
        count("*").alias("renewals_due"),
        count_if(col("started") > 0).alias("renewals_won"),
        money_sum("due").alias("due_mrr"),
        money_sum(renewed_mrr).alias("renewed_mrr"),
        money_sum(col("started") - renewed_mrr).alias("uplift_mrr"),
    )
    return monthly_renewals.withColumn(
        "renewal_rate", col("renewed_mrr").cast("double") / col("due_mrr")
    )
