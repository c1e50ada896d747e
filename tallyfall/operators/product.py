"""Product usage by feature and by month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from tallyfall.functions.dates import trunc_to_month
from tallyfall.functions.frames import coalesce_unknown
from tallyfall.functions.numbers import coalesce_zero


def prepare_feature_usage(usage_fact: DataFrame) -> DataFrame:
    """Drop usage with a null account or date, add ``report_month``, and fill null feature names."""
    return usage_fact.dropna(subset=["account_id", "usage_date"]).withColumns(
        {
            "report_month": trunc_to_month("usage_date"),
            "feature_name": coalesce_unknown("feature_name"),
        }
    )


def compute_feature_adoption(usage_fact: DataFrame) -> DataFrame:
    """Compute event counts, adoption rate among active accounts, and errors per use by month and feature."""
    group_keys = ["report_month", "feature_name"]
    # The monthly subtotal row (null feature) provides the active account count in the same pass.
    totals = (
        prepare_feature_usage(usage_fact)
        .groupingSets([group_keys, ["report_month"]], *group_keys)
        .agg(
            count("*").alias("feature_events"),
            count_if("is_beta_feature").alias("beta_events"),
            count_distinct("account_id").alias("account_count"),
            coalesce_zero(F.sum("usage_count")).alias("total_usage_count"),
            coalesce_zero(F.sum("error_count")).alias("total_error_count"),
        )
    )
    return (
        totals.withColumn(
            "active_accounts",
            F.max("account_count").over(Window.partitionBy("report_month")),
        )
        .filter("feature_name is not null")
        .selectExpr(
            *group_keys,
            "feature_events",
            "beta_events",
            "account_count",
            "account_count / active_accounts as adoption_rate",
            "total_usage_count",
            "total_error_count",
            "if(total_usage_count > 0, total_error_count / total_usage_count, null) as errors_per_use",
        )
    )


def aggregate_usage_by_month(usage_fact: DataFrame) -> DataFrame:
    """Compute the row count, distinct accounts, date range and total usage per ``usage_month``."""
    return usage_fact.groupBy("usage_month").agg(
        count("*").alias("row_count"),
        count_distinct("account_id").alias("account_count"),
        F.min("usage_date").alias("first_date"),
        F.max("usage_date").alias("last_date"),
        coalesce_zero(F.sum("usage_count")).alias("total_usage_count"),
    )
