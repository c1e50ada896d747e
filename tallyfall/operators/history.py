"""Current state, SCD Type 2 history and point-in-time state derived from the subscription change feed.

Each update contains the full row after the change. Updates are ordered by ``updated_at`` and then
``update_id``, never by arrival, and the row from the initial extract sorts before all of them.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from tallyfall.functions.dates import trunc_to_month
from tallyfall.functions.frames import coalesce_unknown, union_all
from tallyfall.functions.intervals import explode_days, aggregate_intervals
from tallyfall.functions.numbers import MONEY_TYPE, money_sum, coalesce_zero
from tallyfall.operators.spine import is_paid
from tallyfall.sources.schemas import RECORD_COLUMNS

SUBSCRIPTION_COLUMNS = tuple(RECORD_COLUMNS["subscriptions"])
STATE_COLUMNS = (*SUBSCRIPTION_COLUMNS, "updated_at", "update_id")
TRACKED_COLUMNS = ("plan_tier", "seats", "mrr_amount")


def get_initial_states(subscriptions: DataFrame) -> DataFrame:
    """Convert the initial extract to state rows with null ``updated_at`` and ``update_id``."""
    return subscriptions.selectExpr(
        *SUBSCRIPTION_COLUMNS,
        "cast(null as timestamp_ntz) as updated_at",
        "bigint(null) as update_id"
    )


def get_all_states(subscriptions: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the initial subscription states with all updates."""
    return union_all(
        [get_initial_states(subscriptions), updates.selectExpr(*STATE_COLUMNS)]
    )


def get_latest_states(states: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Return the latest state for each combination of subscription and ``extra_keys``.

    The rank limit also applies before the shuffle, so a skewed subscription key shuffles one row per task.
    """
    latest_first = Window.partitionBy("subscription_id", *extra_keys).orderBy(
        desc("updated_at"), desc("update_id")
    )
    return (
        states.withColumn("_rank", row_number().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def classify_changes(current: DataFrame, original: DataFrame) -> DataFrame:
    """Classify each current state as inserted, updated or unchanged, and include its last update ID."""
    row_struct = struct(*SUBSCRIPTION_COLUMNS)
    change_kind = (
        when(col("original").isNull(), "inserted")
        .when(col("original").eqNullSafe(row_struct), "unchanged")
        .otherwise("updated")
    )
    original_rows = original.select("subscription_id", row_struct.alias("original"))
    return current.join(original_rows, "subscription_id", "left").select(
        *SUBSCRIPTION_COLUMNS,
        col("update_id").alias("last_update_id"),
        change_kind.alias("change_kind")
    )


def build_scd2_history(
    states: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build SCD Type 2 history with a version number and validity interval for each change in the tracked columns."""
    return _build_versions(states, tracked_columns).selectExpr(
        "subscription_id",
        "version_no",
        "values.*",
        "valid_from",
        "valid_to",
        "valid_to is null as is_current",
    )


def compute_plan_migrations(states: DataFrame) -> DataFrame:
    """Count monthly migrations between plan tiers and sum their MRR change."""
    migrations = _build_versions(states, ["plan_tier", "mrr_amount"]).filter(
        "previous.plan_tier != values.plan_tier"
    )
    return migrations.groupBy(
        trunc_to_month("valid_from").alias("change_month"),
        col("previous.plan_tier").alias("from_tier"),
        col("values.plan_tier").alias("to_tier"),
    ).agg(
        count("*").alias("migrations"),
        count_distinct("subscription_id").alias("subscription_count"),
        money_sum(
            coalesce_zero("values.mrr_amount") - coalesce_zero("previous.mrr_amount")
        ).alias("mrr_change"),
    )


def compute_point_in_time_mrr(
    states: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute MRR per day and plan tier as known on that day, ignoring later backdated updates.

    A state counts while it is both the latest known state and within its subscription term. Those intervals are
    aggregated per tier before exploding to days, which avoids generating a row per subscription per day.
    """
    known_from = greatest(col("updated_at").cast("date"), lit(first_day))
    daily_states = get_latest_states(
        states.withColumn("known_from", known_from), "known_from"
    )
    known_until = lead("known_from").over(
        Window.partitionBy("subscription_id").orderBy("known_from")
    )
    intervals = (
        daily_states.withColumn("known_until", known_until)
        .filter(is_paid() & col("start_date").isNotNull())
        .select(
            coalesce_unknown("plan_tier"),
            "mrr_amount",
            greatest("known_from", "start_date").alias("starts"),
            least("known_until", "end_date", lit(last_day + timedelta(days=1))).alias(
                "stops"
            ),
        )
        .filter("starts < stops")
    )
    tier_totals = aggregate_intervals(
        intervals, ["plan_tier"], subscription_count=lit(1), mrr=col("mrr_amount")
    )
    return explode_days(
        tier_totals.filter("subscription_count > 0"), "state_date"
    ).select(
        "state_date", "plan_tier", "subscription_count", col("mrr").cast(MONEY_TYPE)
    )


def _build_versions(states: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    """Return one row per version with its ``values``, ``previous`` values, version number and validity interval.

    The feed can be heavily skewed towards one subscription, so the window is also partitioned by hour. Changes
    are detected within each hour, then an hourly summary extends the comparison and numbering across hours.
    """
    partition_keys = ["subscription_id", "hour"]
    hour_window = Window.partitionBy(*partition_keys).orderBy("valid_from")
    changes = (
        get_latest_states(states, "updated_at")
        .select(
            "subscription_id",
            expr(
                "coalesce(unix_date(date(updated_at)) * 24 + hour(updated_at), -2147483648)"
            ).alias("hour"),
            col("updated_at").alias("valid_from"),
            struct(*tracked_columns).alias("values"),
        )
        .withColumn("previous", lag("values").over(hour_window))
        .filter("not values <=> previous")
        .withColumns(
            {
                "position": row_number().over(hour_window),
                "valid_to": lead("valid_from").over(hour_window),
            }
        )
    )
    return (
        changes.join(_summarize_hourly_changes(changes), partition_keys)
        .filter("position > carried_over")
        .selectExpr(
            "subscription_id",
            "int(versions_before + position - carried_over) as version_no",
            "values",
            "coalesce(previous, values_before) as previous",
            "valid_from",
            "coalesce(valid_to, next_opening) as valid_to",
        )
    )


def _summarize_hourly_changes(changes: DataFrame) -> DataFrame:
    """Return the prior values, prior version count and next version start for each subscription and hour.

    ``carried_over`` is 1 if the hour's first state is unchanged from the preceding state.
    """
    hourly = changes.groupBy("subscription_id", "hour").agg(
        count("*").alias("states"),
        min_by(struct("values", "valid_from", "valid_to"), "position").alias("first"),
        max_by("values", "position").alias("last_values"),
    )
    subscription_window = Window.partitionBy("subscription_id")
    ordered_window = subscription_window.orderBy("hour")
    earlier_hours = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    later_hours = subscription_window.orderBy(desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        hourly.withColumn("values_before", lag("last_values").over(ordered_window))
        .withColumn("carried_over", expr("int(first.values <=> values_before)"))
        .select(
            "subscription_id",
            "hour",
            "values_before",
            "carried_over",
            coalesce_zero(expr("sum(states - carried_over)").over(earlier_hours)).alias(
                "versions_before"
            ),
            expr("min(if(carried_over = 1, first.valid_to, first.valid_from))")
            .over(later_hours)
            .alias("next_opening"),
        )
    )
