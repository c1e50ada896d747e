"""Persistent ticket log that streaming jobs use to deduplicate and look up tickets across batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyfall.sources.keyed_logs import KeyedLog


def earliest_day(df: DataFrame, column: str) -> Column:
    """Return the column's minimum date (null if empty) as a literal, so filters on it can skip older files."""
    return lit(df.agg(F.min(column).cast("date").cast("string")).head()[0]).cast("date")


class TicketLog:
    """A deduplicated log of tickets, each tagged with the ID of the micro-batch it first arrived in."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedLog(spark, path, ["ticket_id"])

    def record(self, tickets: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the batch's new tickets. Replaying a batch returns the same tickets."""
        new_tickets = tickets.dropDuplicates(["ticket_id"])
        if self.table.exists():
            new_tickets = new_tickets.join(
                self.table.entries(for_keys=tickets), "ticket_id", "left_anti"
            )
        self.table.append(
            new_tickets.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )
        return (
            self.table.entries()
            .filter(col("batch_id") == batch_id)
            .select(*tickets.columns)
        )

    def since(self, start_date: Column) -> DataFrame:
        """Return the logged tickets submitted on or after ``start_date``."""
        return self.table.entries().filter(
            col("submitted_at") >= start_date.cast("timestamp_ntz")
        )
