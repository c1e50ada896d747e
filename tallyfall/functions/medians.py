"""Exact medians for large groups, computed from a histogram.

Spark's built-in ``median`` holds a group's values in a single in-memory buffer. Here rows are first counted
per distinct value, so only a group's counts are shuffled to a single task, where they can spill to disk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, including null, with its ``rows`` count and any ``extra_aggs``.

    To get the median, group the result by ``keys`` again and aggregate with ``histogram_median``.
    """
    counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("rows"), *extra_aggs)
    non_null_count = F.sum(when(col(value_col).isNotNull(), col("rows")))
    key_window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumn(
        "_past_middle",
        non_null_count.over(cumulative_window) * 2 - non_null_count.over(full_window),
    )


def histogram_median(value_col: str) -> Column:
    """Aggregate ``build_histogram`` output to the mean of the two middle values, or null if there are no values."""
    lower = F.min(when(col("_past_middle") >= 0, col(value_col)))
    upper = F.min(when(col("_past_middle") > 0, col(value_col)))
    return (lower + upper) / 2
