"""Small helpers for assembling DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

UNKNOWN = "unknown"


def coalesce_unknown(col_name: str) -> Column:
    """Replace nulls in a categorical column with ``unknown``, preserving the column name."""
    return coalesce(col_name, lit(UNKNOWN)).alias(col_name)


def is_true(flag: Column | str) -> Column:
    """Return the boolean flag, treating null as false."""
    return coalesce(flag, lit(False))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def prepend_literal_columns(frame: DataFrame, **literals: object) -> DataFrame:
    """Add literal columns before the existing columns."""
    return frame.select(
        *(lit(value).alias(name) for name, value in literals.items()), "*"
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow gives Spark size statistics and avoids a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repeat_rows(frame: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times. Large counts are split into chunks and distributed across tasks."""
    chunks_df = (
        frame.where(col(count_col) > 0)
        .withColumn("_first", explode(sequence(lit(1), col(count_col), lit(chunk))))
        .repartition(frame.columns[0], "_first")
    )
    chunk_end = least(col(count_col), col("_first") + (chunk - 1))
    return chunks_df.withColumn("_copy", explode(sequence("_first", chunk_end))).drop(
        count_col, "_first", "_copy"
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
