"""Restatements of the monthly MRR waterfall caused by late-arriving, missing or changed data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count_if, get, lit, posexplode, when

from tallyfall.functions.dates import trunc_to_month
from tallyfall.functions.frames import is_true
from tallyfall.functions.numbers import MONEY_TYPE, money_sum
from tallyfall.operators.revenue import ACCOUNT_MONTH_KEY, get_valid_churn_events


def restate_late_churn(movements: DataFrame, raw_churn_events: DataFrame) -> DataFrame:
    """Split each month's MRR losses into churn and contraction, both at month-end close and as restated.

    A loss whose churn event was not loaded until a later month was initially reported as contraction.
    """
    on_time_events = get_valid_churn_events(raw_churn_events).filter(
        trunc_to_month("loaded_at") <= col("report_month")
    )
    known_at_close = on_time_events.selectExpr(
        *ACCOUNT_MONTH_KEY, "true as known_at_close"
    ).distinct()
    is_churn = {
        "at_close": is_true("known_at_close"),
        "final": col("movement_type") == "churn",
    }
    mrr_aggs = (
        money_sum(when(condition, col("mrr_change"))).alias(
            f"{movement_type}_mrr_{version}"
        )
        for version, churned in is_churn.items()
        for movement_type, condition in (("churn", churned), ("contraction", ~churned))
    )
    return (
        movements.filter("mrr_change < 0")
        .join(known_at_close, ACCOUNT_MONTH_KEY, "left")
        .groupBy("report_month")
        .agg(
            *mrr_aggs,
            count_if(is_churn["at_close"] != is_churn["final"]).alias(
                "reclassified_accounts"
            ),
        )
    )


def find_unlogged_churn(
    movements: DataFrame, churn_events: DataFrame, as_of: date
) -> DataFrame:
    """Find contractions to zero MRR and explain why each was not classified as churn.

    The first matching explanation is used: all of the month's events are flagged as reactivations, an event
    is dated in the previous or next month, or there is no event in that range. Events in a month that already
    has a churn movement are attributed to that movement and excluded here.
    """
    # Keyed by the month offset from the event to the loss, in order of precedence.
    explanations = {
        0: "flagged_as_reactivation",
        1: "logged_month_before",
        -1: "logged_month_after",
    }
    event_months = churn_events.select(
        "account_id", trunc_to_month("churn_date").alias("report_month")
    ).distinct()
    nearby_events = (
        event_months.join(
            movements.filter("movement_type = 'churn'"), ACCOUNT_MONTH_KEY, "left_anti"
        )
        .select(*ACCOUNT_MONTH_KEY, posexplode(lit(list(explanations))))
        .groupBy("account_id", add_months("report_month", "col").alias("report_month"))
        .agg(get(lit(list(explanations.values())), F.min("pos")).alias("explanation"))
    )
    return (
        movements.filter("movement_type = 'contraction' and current_mrr = 0")
        .filter(col("report_month") <= as_of)
        .join(nearby_events, ACCOUNT_MONTH_KEY, "left")
        .selectExpr(
            *ACCOUNT_MONTH_KEY,
            "previous_mrr as lost_mrr",
            "coalesce(explanation, 'no_event') as explanation",
        )
    )


def compare_waterfalls(old: DataFrame, new: DataFrame, as_of: date) -> DataFrame:
    """Compare two versions of the waterfall by month and movement type, up to ``as_of``."""
    join_keys = ["report_month", "movement_type"]
    measures = ("account_count", "mrr_change")

    def prepare_version(prefix: str, waterfall: DataFrame) -> DataFrame:
        reported = waterfall.filter(col("report_month") <= as_of)
        return reported.withColumnsRenamed(
            {measure: f"{prefix}_{measure}" for measure in measures}
        )

    return (
        prepare_version("old", old)
        .join(prepare_version("new", new), join_keys, "full")
        .select(
            *join_keys,
            *(
                f"{prefix}_{measure}"
                for measure in measures
                for prefix in ("old", "new")
            ),
        )
        .fillna(0)
        .withColumn(
            "mrr_difference",
            (col("new_mrr_change") - col("old_mrr_change")).cast(MONEY_TYPE),
        )
    )
