"""Helpers for date intervals in the columns ``starts`` and ``stops``. The stop is exclusive; null means open-ended."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
)

from tallyfall.functions.dates import calendar_months_between


def aggregate_intervals(
    intervals: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Sum overlapping intervals into non-overlapping segments without exploding them.

    Each measure is added at its interval's start and subtracted at its stop. The result has one segment per
    key and boundary date, ending at the key's next boundary, with each measure's running total and ``<name>_change``.

    Deltas are aggregated before windowing, so a window partition has at most one row per date, regardless
    of how many intervals its key has.
    """
    start_event = struct(
        "starts", *(measure.alias(name) for name, measure in measures.items())
    )
    stop_event = struct(
        col("stops").alias("starts"),
        *((-measure).alias(n) for n, measure in measures.items()),
    )
    deltas_df = (
        intervals.select(*keys, inline(array(start_event, stop_event)))
        .filter("starts is not null")
        .groupBy(*keys, "starts")
        .agg(*(F.sum(name).alias(f"{name}_change") for name in measures))
    )
    key_window = Window.partitionBy(*keys).orderBy("starts")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return deltas_df.select(
        "*",
        lead("starts").over(key_window).alias("stops"),
        *(
            F.sum(f"{name}_change").over(cumulative_window).alias(name)
            for name in measures
        ),
    )


def explode_months(intervals: DataFrame, output_col: str = "report_month") -> DataFrame:
    """Explode each bounded interval into one row per month. Both bounds must be the first day of a month."""
    offsets_df = _explode_offsets(intervals, calendar_months_between("starts", "stops"))
    return offsets_df.withColumn(output_col, add_months("starts", "_offset")).drop(
        "_offset"
    )


def explode_days(intervals: DataFrame, output_col: str) -> DataFrame:
    """Explode each bounded interval into one row per day."""
    offsets_df = _explode_offsets(intervals, datediff("stops", "starts"))
    return offsets_df.withColumn(output_col, date_add("starts", "_offset")).drop(
        "_offset"
    )


def day_bin(day: Column | str, bin_days: int) -> Column:
    """Return the index of the fixed-width bin of ``bin_days`` days that contains ``day``."""
    return floor(unix_date(day) / bin_days).cast("int")


def split_into_bins(intervals: DataFrame, bin_days: int) -> DataFrame:
    """Split bounded intervals at bin boundaries into one row per bin, with the bin index in ``block``.

    Dates can then be matched to their intervals with an equi-join on the bin instead of a range join.
    """
    bins = sequence(
        day_bin("starts", bin_days), day_bin(date_sub("stops", 1), bin_days)
    )
    binned_df = intervals.filter("starts < stops").withColumn("block", explode(bins))
    bin_start = date_from_unix_date(col("block") * bin_days)
    return binned_df.withColumns(
        {
            "starts": greatest("starts", bin_start),
            "stops": least("stops", date_add(bin_start, bin_days)),
        }
    )


def _explode_offsets(intervals: DataFrame, length: Column) -> DataFrame:
    offsets = explode(sequence(lit(0), length - 1))
    return intervals.filter("starts < stops").withColumn("_offset", offsets)
