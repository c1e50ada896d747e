"""Strict bulk loading and export of CSV directories. Values round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from tallyfall.sources.csv_fields import CSV_OPTIONS, has_cast_failure, cast_record
from tallyfall.sources.schemas import RECORD_COLUMNS, to_ddl
from tallyfall.sources.tables import Table


def export_csv(
    df: DataFrame, source: str, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write a source to a new directory of UTF-8 CSV files with headers.

    Nulls are written as empty fields and empty strings as ``""``. Files with multiline values are not
    splittable, so each file is kept small enough for a single task.
    """
    df.select(*RECORD_COLUMNS[source]).write.options(
        **CSV_OPTIONS,
        header=True,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=rows_per_file,
    ).csv(path)


def read_csv(
    spark: SparkSession, source: str, path: str, line_ending: str = "\n"
) -> DataFrame:
    """Read a CSV directory with the source's schema. A mismatched header or malformed record fails the read."""
    columns = RECORD_COLUMNS[source]
    reader = spark.read.schema(to_ddl(dict.fromkeys(columns, "string"))).options(
        **CSV_OPTIONS,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
        multiLine=True,
        lineSep=line_ending,
        # Unquoted empty fields are always null. A unique sentinel prevents "" from also being read as null.
        nullValue=uuid.uuid4().hex,
    )
    parsed_df = (
        reader.csv(path)
        .select(struct(*columns).alias("fields"))
        .withColumn("record", cast_record("fields", columns, fractional_seconds=True))
    )
    error_expr = raise_error(
        concat(lit(f"Malformed {source} record: "), to_json("fields"))
    )
    validated_record = when(
        has_cast_failure("fields", "record", columns), error_expr
    ).otherwise(col("record"))
    return parsed_df.select(inline(array(validated_record)))


def load_csv(source: str, path: str, table: Table, line_ending: str = "\n") -> None:
    """Overwrite a raw table with the contents of a CSV directory. A failed load leaves the table unchanged."""
    table.replace(read_csv(table.spark, source, path, line_ending))
