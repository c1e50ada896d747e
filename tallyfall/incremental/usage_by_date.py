"""The usage fact table, partitioned for date range queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfall.functions.dates import trunc_to_month, month_start
from tallyfall.sources.tables import Table


class DatePartitionedUsage:
    """Usage partitioned by ``usage_month`` and sorted by ``usage_date`` within each file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(
            spark, path, partition_by="usage_month", sort_by=["usage_date"]
        )

    def replace(self, usage_fact: DataFrame) -> None:
        """Overwrite the entire table."""
        self.table.replace(_with_usage_month(usage_fact))

    def replace_month(self, day: date, usage_fact: DataFrame) -> None:
        """Overwrite the partition for the month containing ``day``, leaving other partitions unchanged."""
        self.table.replace_partitions([month_start(day)], _with_usage_month(usage_fact))

    def read(self) -> DataFrame:
        """Return all rows, including the ``usage_month`` partition column."""
        return self.table.read()

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Return the rows in an inclusive date range, using partition pruning to skip other months."""
        pruned = self.read().filter(
            col("usage_month").between(month_start(start_date), end_date)
        )
        return pruned.filter(col("usage_date").between(start_date, end_date)).drop(
            "usage_month"
        )


def _with_usage_month(usage_fact: DataFrame) -> DataFrame:
    return usage_fact.withColumn("usage_month", trunc_to_month("usage_date"))
