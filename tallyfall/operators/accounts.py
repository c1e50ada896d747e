"""The account dimension and its subscription and churn rollups."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    lit,
    sort_array,
    when,
)

from tallyfall.functions.numbers import MONEY_TYPE


def build_subscription_rollup(subscriptions: DataFrame) -> DataFrame:
    """Aggregate staged subscriptions per account, including trials and ended subscriptions.

    With multiple active plans, ``current_plan_tier`` is the lexicographic maximum, so Pro is chosen over Enterprise.
    """
    return (
        subscriptions.filter("account_id is not null")
        .groupBy("account_id")
        .agg(
            count("*").alias("total_subscriptions"),
            count_if("is_active").alias("active_subscriptions"),
            F.sum("mrr_amount").cast(MONEY_TYPE).alias("total_mrr"),
            F.min("start_date").alias("first_subscription_date"),
            F.max("start_date").alias("latest_subscription_date"),
            F.max(when(col("is_active"), col("plan_tier"))).alias("current_plan_tier"),
            count_if("upgrade_flag").alias("total_upgrades"),
            count_if("downgrade_flag").alias("total_downgrades"),
        )
    )


def build_churn_rollup(churn_events: DataFrame) -> DataFrame:
    """Aggregate churn events per account. Duplicate events are all counted; reason codes are deduplicated."""
    reasons = sort_array(collect_set("reason_code"))
    return (
        churn_events.filter("account_id is not null")
        .groupBy("account_id")
        .agg(
            count("*").alias("churn_event_count"),
            F.max("churn_date").alias("last_churn_date"),
            bool_or("is_reactivation").alias("has_reactivation"),
            when(count("reason_code") > 0, array_join(reasons, ", ")).alias(
                "churn_reasons"
            ),
            F.sum("refund_amount_usd").cast(MONEY_TYPE).alias("total_refund_amount"),
        )
    )


def build_account_dimension(
    accounts: DataFrame, subscriptions: DataFrame, churn_events: DataFrame, as_of: date
) -> DataFrame:
    """Left-join staged accounts to the subscription and churn rollups, leaving nulls where there is no match.

    Lifetime runs from signup to the last churn, even if the account reactivated, or to ``as_of`` if it never churned.
    """
    subscription_rollup = build_subscription_rollup(subscriptions).withColumnRenamed(
        "total_mrr", "current_total_mrr"
    )
    lifetime_days = datediff(coalesce("last_churn_date", lit(as_of)), "signup_date")
    return (
        accounts.join(subscription_rollup, "account_id", "left")
        .join(build_churn_rollup(churn_events), "account_id", "left")
        .withColumn("account_lifetime_days", lifetime_days)
    )
