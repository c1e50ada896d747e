"""MRR waterfall drilldowns by segment, account, subscription, and seat and price effects."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from tallyfall.functions.frames import UNKNOWN
from tallyfall.functions.intervals import aggregate_intervals
from tallyfall.functions.joins import lookup_join
from tallyfall.functions.numbers import money_sum, rounded_ratio
from tallyfall.operators.revenue import (
    ACCOUNT_MONTH_KEY,
    filter_to_reported_months,
    build_mrr_waterfall,
)

SEGMENT_DIMENSIONS = ("industry", "country", "referral_source", "initial_plan_tier")

_MOVEMENT_GROUP_KEYS = ["report_month", "movement_type"]


def build_waterfall_by_segment(
    movements: DataFrame,
    accounts: DataFrame,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Build the MRR waterfall for each value of ``dimensions``, which are string columns of the staged accounts."""
    unpivoted = movements.join(accounts, "account_id", "left").unpivot(
        [*_MOVEMENT_GROUP_KEYS, "mrr_change"], list(dimensions), "dimension", "segment"
    )
    return build_mrr_waterfall(
        unpivoted.fillna({"segment": UNKNOWN}), "dimension", "segment"
    )


def find_top_movers(
    movements: DataFrame, accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top accounts by absolute MRR change per month and movement type, with their share of the total."""
    rank_window = Window.partitionBy(*_MOVEMENT_GROUP_KEYS).orderBy(
        F.abs("mrr_change").desc(), "account_id"
    )
    top_movers = movements.withColumn(
        "mover_rank", row_number().over(rank_window)
    ).filter(col("mover_rank") <= top_n)
    totals = movements.groupBy(*_MOVEMENT_GROUP_KEYS).agg(
        F.sum("mrr_change").alias("bucket_total")
    )
    return (
        top_movers.join(totals, _MOVEMENT_GROUP_KEYS)
        .join(accounts.select("account_id", "account_name"), "account_id", "left")
        .selectExpr(
            *_MOVEMENT_GROUP_KEYS,
            "mover_rank",
            "account_id",
            "account_name",
            "mrr_change",
            "double(mrr_change) / double(bucket_total) as bucket_share",
        )
    )


def build_subscription_movements(terms: DataFrame, movements: DataFrame) -> DataFrame:
    """Build start and stop events for each paid term, labelled with the account's movement type for that month.

    The label is ``retained`` when starts and stops net to zero, as in a renewal at the same price.
    """

    def event_struct(kind: str, month_col: str, mrr_change: Column) -> Column:
        return struct(
            lit(kind).alias("event_kind"),
            col(month_col).alias("report_month"),
            mrr_change.alias("mrr_change"),
        )

    mrr = col("mrr_amount")
    term_events = inline(
        array(event_struct("start", "starts", mrr), event_struct("stop", "stops", -mrr))
    )
    events = terms.filter("account_id is not null").select(
        "subscription_id", "account_id", term_events
    )
    movement_types = movements.select(*ACCOUNT_MONTH_KEY, "movement_type")
    reported = filter_to_reported_months(events, terms)
    return lookup_join(
        reported,
        movement_types,
        ACCOUNT_MONTH_KEY,
        spread_by="subscription_id",
        probe=events,
    ).select(
        "subscription_id",
        "event_kind",
        *ACCOUNT_MONTH_KEY,
        "mrr_change",
        coalesce("movement_type", lit("retained")).alias("account_movement_type"),
    )


def split_seat_price_effects(terms: DataFrame, as_of: date) -> DataFrame:
    """Split the monthly MRR change of accounts that keep paying into seat and price effects.

    Seat changes are valued at the account's previous price per seat, rounded to the cent. The remainder is
    attributed to price. If a seat count is null or not positive, the change is left unattributed.
    """
    has_seats = col("seats") > 0
    intervals = aggregate_intervals(
        terms.filter("account_id is not null"),
        ["account_id"],
        mrr=col("mrr_amount"),
        seats=when(has_seats, col("seats")).otherwise(0),
        unsized=when(has_seats, 0).otherwise(1),
    )
    previous_mrr = expr("mrr - mrr_change")
    previous_seats = expr("seats - seats_change")
    seat_effect = when(
        expr("unsized = 0 and unsized_change = 0"),
        rounded_ratio(previous_mrr * col("seats_change"), previous_seats, 2),
    )
    return (
        intervals.filter(
            "mrr > 0 and mrr > mrr_change and (mrr_change != 0 or seats_change != 0)"
        )
        .filter(col("starts") <= as_of)
        .withColumn("seat_effect", seat_effect)
        .groupBy(col("starts").alias("report_month"))
        .agg(
            count("*").alias("account_count"),
            money_sum("mrr_change").alias("mrr_change"),
            money_sum("seat_effect").alias("seat_effect"),
            money_sum(expr("mrr_change - seat_effect")).alias("price_effect"),
            money_sum(when(isnull("seat_effect"), col("mrr_change"))).alias(
                "unattributed"
            ),
        )
    )
