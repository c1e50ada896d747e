"""Monthly recurring revenue (MRR) per account, MRR movements, and the MRR waterfall.

An account's MRR changes only when one of its subscriptions starts or ends. Movements are therefore
computed from the two endpoints of each term (see ``spine.paid_terms``) rather than from every month it
covers, so at most two rows per subscription are shuffled regardless of its duration.

Callers that have already computed ``mrr_steps`` for the terms can pass it as ``steps`` to skip those shuffles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    when,
)

from tallyfall.functions.dates import trunc_to_month
from tallyfall.functions.frames import is_true, union_all
from tallyfall.functions.intervals import explode_months, aggregate_intervals
from tallyfall.functions.numbers import (
    MONEY_TYPE,
    money_sum,
    coalesce_zero,
    rounded_ratio,
)

MOVEMENT_TYPES = ("new", "expansion", "reactivation", "contraction", "churn")
ACCOUNT_MONTH_KEY = ["account_id", "report_month"]


def mrr_steps(terms: DataFrame) -> DataFrame:
    """Return each account's MRR as month intervals, with zero MRR in gaps. Terms without an account are dropped."""
    steps = aggregate_intervals(
        _drop_null_accounts(terms), ["account_id"], mrr=col("mrr_amount"), held=lit(1)
    )
    running_window = (
        Window.partitionBy("account_id")
        .orderBy("starts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return steps.select(
        "account_id",
        "starts",
        "stops",
        col("mrr").cast(MONEY_TYPE),
        col("mrr_change").cast(MONEY_TYPE),
        col("held").alias("subscription_count"),
        F.min("starts").over(running_window).alias("first_active_month"),
    )


def account_monthly_mrr(terms: DataFrame, steps: DataFrame | None = None) -> DataFrame:
    """Return one row per account and paid month, with MRR summed across concurrent subscriptions."""
    account_months = explode_months(
        _get_or_compute_steps(terms, steps).filter("mrr > 0")
    )
    return account_months.select(
        *ACCOUNT_MONTH_KEY, "mrr", "subscription_count", "first_active_month"
    )


def get_first_active_months(terms: DataFrame) -> DataFrame:
    """Return the first paid month for each account."""
    return (
        _drop_null_accounts(terms)
        .groupBy("account_id")
        .agg(F.min("starts").alias("first_active_month"))
    )


def filter_to_reported_months(
    changes: DataFrame, terms: DataFrame, steps: DataFrame | None = None
) -> DataFrame:
    """Drop changes in months where total MRR falls to zero, since those months are not reported."""
    # Aggregating the account steps lets Spark reuse the shuffle that produced the changes.
    steps = _get_or_compute_steps(terms, steps)
    monthly_changes = steps.groupBy(col("starts").alias("report_month")).agg(
        F.sum("mrr_change").alias("net")
    )
    running_totals = monthly_changes.withColumn(
        "total", F.sum("net").over(Window.orderBy("report_month"))
    )
    zero_mrr_months = running_totals.filter("total = 0").select("report_month")
    # Safe to broadcast: at most one row per calendar month.
    return changes.join(broadcast(zero_mrr_months), "report_month", "left_anti")


def compute_period_over_period(terms: DataFrame) -> DataFrame:
    """Compare each account's MRR with the previous calendar month, omitting rows where both are zero."""
    steps = mrr_steps(terms)
    # Keep only the first month of each gap, which records the drop to zero.
    trimmed_steps = steps.withColumn(
        "stops", expr("if(mrr > 0, stops, add_months(starts, 1))")
    )
    change = coalesce_zero(
        when(col("report_month") == col("starts"), col("mrr_change"))
    )
    return filter_to_reported_months(explode_months(trimmed_steps), terms).select(
        *ACCOUNT_MONTH_KEY, *_mrr_comparison_columns(change)
    )


def counts_as_churn() -> Column:
    """Return a predicate for churn events that are not flagged as reactivations."""
    return ~is_true("is_reactivation")


def get_valid_churn_events(churn_events: DataFrame) -> DataFrame:
    """Return non-reactivation churn events that have an account and a date, adding ``report_month``."""
    complete_events = churn_events.filter(
        "account_id is not null and churn_date is not null"
    )
    return complete_events.filter(counts_as_churn()).withColumn(
        "report_month", trunc_to_month("churn_date")
    )


def aggregate_churn_months(churn_events: DataFrame) -> DataFrame:
    """Count distinct valid churn events per account and month."""
    event_count = count_distinct("churn_event_id").alias("event_count")
    return (
        get_valid_churn_events(churn_events)
        .groupBy(*ACCOUNT_MONTH_KEY)
        .agg(event_count)
    )


def mrr_movements(
    terms: DataFrame, churn_events: DataFrame, steps: DataFrame | None = None
) -> DataFrame:
    """Classify every change in an account's monthly MRR by movement type.

    Churn is driven by events: any decrease in a month with a churn event is ``churn``, and any other decrease
    is ``contraction``, even down to zero. An increase is ``new`` in the account's first month, ``reactivation``
    after a gap, and otherwise ``expansion``.
    """
    changes = (
        _get_or_compute_steps(terms, steps)
        .filter("mrr_change != 0")
        .withColumnRenamed("starts", "report_month")
    )
    churn_months = aggregate_churn_months(churn_events).select(
        *ACCOUNT_MONTH_KEY, lit(True).alias("is_logged")
    )
    decrease_type = when(col("is_logged"), "churn").otherwise("contraction")
    increase_type = (
        when(col("mrr") > col("mrr_change"), "expansion")
        .when(col("report_month") > col("first_active_month"), "reactivation")
        .otherwise("new")
    )
    return (
        filter_to_reported_months(changes, terms, steps)
        .join(churn_months, ACCOUNT_MONTH_KEY, "left")
        .select(
            *ACCOUNT_MONTH_KEY,
            *_mrr_comparison_columns(col("mrr_change")),
            is_true("is_logged").alias("has_churn_event"),
            "first_active_month",
            when(col("mrr_change") < 0, decrease_type)
            .otherwise(increase_type)
            .alias("movement_type"),
        )
    )


def build_mrr_waterfall(movements: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate account counts and signed MRR change by month, movement type and any extra ``dimensions``."""
    return movements.groupBy(*dimensions, "report_month", "movement_type").agg(
        count("*").alias("account_count"), money_sum("mrr_change").alias("mrr_change")
    )


def movement_mrr(movement_type: str) -> Column:
    """Sum the signed MRR change of one type over movement or waterfall rows, aliased as ``<type>_mrr``."""
    return money_sum(_measure_for_movement_type(movement_type, "mrr_change")).alias(
        f"{movement_type}_mrr"
    )


def monthly_ending_mrr(
    spine: DataFrame, terms: DataFrame, steps: DataFrame | None = None
) -> DataFrame:
    """Compute total MRR and the number of paying accounts for each month.

    The total is summed from the spine independently of the movements, so the balance check is a meaningful
    reconciliation. Accounts are counted from their non-overlapping steps, which avoids a distinct count
    over the spine.
    """
    mrr_amounts = _drop_null_accounts(spine).select("report_month", "mrr_amount")
    interval_counts = (
        _get_or_compute_steps(terms, steps)
        .filter("mrr > 0")
        .groupBy("starts", "stops")
        .agg(count("*").alias("accounts"))
    )
    return (
        union_all(
            [
                mrr_amounts,
                explode_months(interval_counts).select("report_month", "accounts"),
            ]
        )
        .groupBy("report_month")
        .agg(
            money_sum("mrr_amount").alias("ending_mrr"),
            F.sum("accounts").alias("active_accounts"),
        )
    )


def summarize_mrr(waterfall: DataFrame, ending_mrr: DataFrame) -> DataFrame:
    """Build the beginning-to-ending MRR bridge, with growth and churn rates, for each month with a movement."""
    monthly_totals = waterfall.groupBy("report_month").agg(
        *map(movement_mrr, MOVEMENT_TYPES),
        money_sum("mrr_change").alias("net_mrr_change"),
        *(
            coalesce_zero(
                F.sum(_measure_for_movement_type(kind, "account_count"))
            ).alias(f"{kind}_accounts")
            for kind in MOVEMENT_TYPES
        ),
    )

    def percent_of_beginning_mrr(amount: Column) -> Column:
        beginning_mrr = col("beginning_mrr")
        return when(beginning_mrr > 0, rounded_ratio(amount * 100, beginning_mrr, 2))

    return (
        monthly_totals.join(ending_mrr, "report_month", "left")
        .withColumn(
            "beginning_mrr", lag("ending_mrr").over(Window.orderBy("report_month"))
        )
        .select(
            "report_month",
            "active_accounts",
            "beginning_mrr",
            *(f"{kind}_mrr" for kind in MOVEMENT_TYPES),
            "net_mrr_change",
            "ending_mrr",
            *(f"{kind}_accounts" for kind in MOVEMENT_TYPES),
            percent_of_beginning_mrr(col("net_mrr_change")).alias(
                "net_mrr_growth_rate_pct"
            ),
            percent_of_beginning_mrr(F.abs("churn_mrr")).alias(
                "gross_mrr_churn_rate_pct"
            ),
        )
        .orderBy("report_month")
    )


def _get_or_compute_steps(terms: DataFrame, steps: DataFrame | None) -> DataFrame:
    return mrr_steps(terms) if steps is None else steps


def _drop_null_accounts(df: DataFrame) -> DataFrame:
    return df.filter("account_id is not null")


def _measure_for_movement_type(movement_type: str, measure: str) -> Column:
    return when(col("movement_type") == movement_type, col(measure))


def _mrr_comparison_columns(change: Column) -> list[Column]:
    return [
        col("mrr").alias("current_mrr"),
        (col("mrr") - change).cast(MONEY_TYPE).alias("previous_mrr"),
        change.cast(MONEY_TYPE).alias("mrr_change"),
    ]
