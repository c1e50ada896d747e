"""Approximate aggregates for dashboards. Tasks shuffle small mergeable sketches instead of raw ids and scores."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tallyfall.functions.dates import trunc_to_month
from tallyfall.functions.frames import coalesce_unknown
from tallyfall.operators.product import prepare_feature_usage


def active_accounts(
    usage_fact: DataFrame, trailing_months: int = 12, precision_bits: int = 13
) -> DataFrame:
    """Estimate distinct accounts per feature for each month and its trailing window, using HyperLogLog.

    The standard error is about ``1 / sqrt(2 ** precision_bits)``, a little over 1% by default.
    """
    monthly_sketches = (
        prepare_feature_usage(usage_fact)
        .groupBy("report_month", "feature_name")
        .agg(
            count("*").alias("events"),
            # Hash the id first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("account_id"), precision_bits).alias("accounts"),
        )
    )
    is_report_month = col("age") == 0
    monthly_estimate = F.max(when(is_report_month, hll_sketch_estimate("accounts")))
    return (
        monthly_sketches.withColumn("age", explode(lit(list(range(trailing_months)))))
        .groupBy(
            add_months("report_month", "age").alias("report_month"), "feature_name"
        )
        .agg(
            F.max(when(is_report_month, col("events"))).alias("feature_events"),
            monthly_estimate.alias("monthly_accounts"),
            greatest(
                monthly_estimate, hll_sketch_estimate(hll_union_agg("accounts"))
            ).alias("yearly_accounts"),
        )
        .filter("feature_events is not null")
    )


def estimate_health_percentiles(
    scorecard: DataFrame,
    accounts: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate health score percentiles per month and industry, with relative rank error up to ``rank_error``."""
    quantiles = percentile_approx(
        "health_score", [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    return (
        scorecard.filter("report_month is not null")
        .join(accounts.select("account_id", "industry"), "account_id", "left")
        .groupBy("report_month", coalesce_unknown("industry"))
        .agg(
            count("health_score").alias("scored_accounts"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
        .filter("scored_accounts > 0")
    )


def find_heavy_hitter_subscriptions(
    raw_usage: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find subscriptions with at least ``min_share`` of a month's raw rows, excluding any below half that share.

    A frequent-items sketch that tracks n items has a count error below 3.5/n of the rows. It is sized for an
    error of one fifth of ``min_share``, and the threshold is midway between the two bounds.
    """
    threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(3.5 * 5 / min_share)
    return (
        raw_usage.dropna(subset=["subscription_id", "usage_date"])
        .groupBy(trunc_to_month("usage_date").alias("report_month"))
        .agg(
            count("*").alias("month_rows"),
            expr(f"approx_top_k(subscription_id, {top_k}, {max_items_tracked})").alias(
                "top"
            ),
        )
        .selectExpr(
            "report_month",
            "month_rows",
            "inline(top) as (subscription_id, estimated_rows)",
        )
        .filter(col("estimated_rows") >= col("month_rows") * threshold)
        .select("report_month", "subscription_id", "month_rows", "estimated_rows")
    )
