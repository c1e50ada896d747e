"""Row-level fact tables: staged records enriched with account and derived columns. Row counts are preserved."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from tallyfall.functions.dates import trunc_to_month
from tallyfall.functions.joins import lookup_join
from tallyfall.functions.numbers import seconds_to_minutes

SUBSCRIPTION_STATUSES = ("trial", "churned", "active", "inactive")

# Maximum resolution hours (inclusive) per speed tier. Slower and unresolved tickets get SLOWEST_TIER.
SPEED_TIER_HOURS = {"fast": 4, "normal": 24, "slow": 72}
SLOWEST_TIER = "very_slow"
SPEED_TIERS = (*SPEED_TIER_HOURS, SLOWEST_TIER)


def speed_tier(hours: Column) -> Column:
    """Map a resolution time in hours to its speed tier."""
    tier_cases = (
        when(hours <= max_hours, tier) for tier, max_hours in SPEED_TIER_HOURS.items()
    )
    return coalesce(*tier_cases, lit(SLOWEST_TIER))


def build_subscription_fact(
    subscriptions: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Enrich subscriptions with account details, status and duration (up to ``as_of`` if still open)."""
    status = (
        when(col("is_trial"), "trial")
        .when(col("churn_flag"), "churned")
        .when(col("is_active"), "active")
        .otherwise("inactive")
    )
    duration = datediff(coalesce("end_date", lit(as_of)), "start_date")
    enriched = _join_parent(
        subscriptions, accounts.select("account_id", "account_name", "industry")
    )
    return enriched.withColumns(
        {"subscription_duration_days": duration, "subscription_status": status}
    )


def build_usage_fact(
    usage: DataFrame, subscriptions: DataFrame, raw_usage: DataFrame | None = None
) -> DataFrame:
    """Enrich staged usage with the subscription's account ID and the duration in minutes.

    If provided, ``raw_usage`` is used to detect skewed subscription keys, which avoids deduplicating twice.
    """
    enriched = _join_parent(
        usage, subscriptions.select("subscription_id", "account_id"), raw_usage
    )
    column_order = _insert_after(
        enriched.columns, "usage_duration_secs", ["usage_duration_mins"]
    )
    return with_duration_minutes(enriched).selectExpr(*column_order)


def with_duration_minutes(usage: DataFrame) -> DataFrame:
    """Add each usage record's duration in minutes."""
    return usage.withColumn(
        "usage_duration_mins", seconds_to_minutes(col("usage_duration_secs"))
    )


def build_ticket_fact(tickets: DataFrame) -> DataFrame:
    """Enrich tickets with their submission month and the speed tier of their reported resolution time."""
    return tickets.withColumns(
        {
            "ticket_month": trunc_to_month("submitted_at"),
            "resolution_speed_tier": speed_tier(col("resolution_time_hours")),
        }
    )


def build_churn_fact(churn_events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enrich churn events with account details, churn month and days since signup."""
    enriched = _join_parent(
        churn_events,
        accounts.select("account_id", "industry", "country", "signup_date"),
    )
    return enriched.withColumns(
        {
            "churn_month": trunc_to_month("churn_date"),
            "days_to_churn": datediff("churn_date", "signup_date"),
        }
    )


def _join_parent(
    df: DataFrame, parent: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Join ``parent`` on its first column and place its other columns directly after the join key."""
    join_key, *parent_columns = parent.columns
    joined = lookup_join(df, parent, [join_key], spread_by=df.columns[0], probe=probe)
    return joined.selectExpr(*_insert_after(df.columns, join_key, parent_columns))


def _insert_after(columns: list[str], anchor: str, new_columns: list[str]) -> list[str]:
    position = columns.index(anchor) + 1
    return [*columns[:position], *new_columns, *columns[position:]]
