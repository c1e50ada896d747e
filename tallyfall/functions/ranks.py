"""Distributed row numbering for groups that are too large for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id

from tallyfall.sources.scratch import materialize


def with_rank(
    df: DataFrame, output_col: str, group_col: str, *order_by: Column
) -> DataFrame:
    """Add a 1-based row number per group. Requires a tie-free ordering and a low-cardinality group, such as month.

    Rows are range-partitioned and numbered within each partition; only partition counts are combined into offsets.
    """
    partitioned_df = df.repartitionByRange(col(group_col), *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Materialize because Spark resamples the range boundaries on every evaluation.
    partitioned_df = materialize(partitioned_df, "ranges")
    offset = F.sum("count").over(Window.partitionBy(group_col).orderBy("_range")) - col(
        "count"
    )
    offsets_df = (
        partitioned_df.groupBy(group_col, "_range")
        .count()
        .select(group_col, "_range", offset.alias("_earlier"))
    )
    local_rank = row_number().over(
        Window.partitionBy(group_col, "_range").orderBy(*order_by)
    )
    return partitioned_df.join(broadcast(offsets_df), [group_col, "_range"]).select(
        *df.columns, (col("_earlier") + local_rank).alias(output_col)
    )
