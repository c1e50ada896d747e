"""Raw table sources for the models."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyfall.functions.dates import timestamp_ntz_literal
from tallyfall.sources.folders import Folder
from tallyfall.sources.schemas import (
    RECORD_COLUMNS,
    SOURCE_NAMES,
    STORED_COLUMNS,
    Columns,
)
from tallyfall.sources.tables import Table


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns declared in its schema."""


class Sources(Protocol):
    """A set of raw tables."""

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""

    def fingerprint(self) -> str:
        """Return a fingerprint that changes whenever the data changes."""

    def as_sql(self, name: str) -> str | None:
        """Return a session-independent SQL query for a raw table, or None if unavailable."""


@dataclass(frozen=True)
class ParquetSources:
    """Raw tables at ``<source_dir>/<name>.parquet``, each a single file or a directory."""

    spark: SparkSession
    source_dir: str

    def read(self, name: str) -> DataFrame:
        path = f"{self.source_dir}/{name}.parquet"
        return conform_to_schema(
            self.spark.read.parquet(path), STORED_COLUMNS[name], path
        )

    def fingerprint(self) -> str:
        """Return a digest of the file paths, sizes and modification times without reading any data."""
        folder = Folder(self.spark, self.source_dir)
        paths = [
            f"{folder.path}/{name}.parquet"
            for name in SOURCE_NAMES
            if folder.has(f"{name}.parquet")
        ]
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        count, digest = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).head()
        return f"{count}:{digest}"

    def as_sql(self, name: str) -> str | None:
        folder = Folder(self.spark, self.source_dir)
        file_name = f"{name}.parquet"
        select_list = ", ".join(_build_cast_exprs(STORED_COLUMNS[name]))
        return (
            f"select {select_list} from parquet.`{folder.uri(file_name)}`"
            if folder.has(file_name)
            else None
        )


@dataclass(frozen=True)
class FrameSources:
    """Raw tables supplied as DataFrames, such as catalog tables. The ``loaded_at`` column is optional."""

    frames: Mapping[str, DataFrame]

    def read(self, name: str) -> DataFrame:
        df = self.frames[name]
        use_record_schema = name in RECORD_COLUMNS and "loaded_at" not in df.columns
        return conform_to_schema(
            df,
            RECORD_COLUMNS[name] if use_record_schema else STORED_COLUMNS[name],
            name,
        )

    def fingerprint(self) -> str:
        """Return a unique value on every call, since changes to a DataFrame's underlying data cannot be detected."""
        return uuid.uuid4().hex

    def as_sql(self, name: str) -> None:
        """Return None, since DataFrames are session-scoped."""


@dataclass(frozen=True)
class OverlaidSources:
    """Wraps other sources and overrides some raw tables with stored tables, such as the merged subscriptions."""

    others: Sources
    tables: Mapping[str, Table]

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            return self.others.read(name)
        return conform_to_schema(self.tables[name].read(), STORED_COLUMNS[name], name)

    def fingerprint(self) -> str:
        versions = (f"{table.path}@{table.version()}" for table in self.tables.values())
        return ",".join([self.others.fingerprint(), *versions])

    def as_sql(self, name: str) -> str | None:
        return (
            self.tables[name].as_sql()
            if name in self.tables
            else self.others.as_sql(name)
        )


def conform_to_schema(df: DataFrame, columns: Columns, source_label: str) -> DataFrame:
    """Select and cast the declared columns, raising ``MissingColumnsError`` if any are missing.

    Passing the schema to the Parquet reader instead would fill missing columns with nulls and
    silently produce incorrect reports.
    """
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{source_label} lacks the declared column(s) {', '.join(missing_columns)}"
        )
    return df.selectExpr(*_build_cast_exprs(columns))


def get_incremental_rows(
    df: DataFrame, watermark: str | None
) -> tuple[DataFrame, str | None]:
    """Return the rows loaded after ``watermark`` and the watermark for the next run.

    Each load must be complete before it appears in the feed, since its timestamp is never reprocessed.
    """
    if watermark:
        df = df.filter(col("loaded_at") > lit(watermark).cast("timestamp_ntz"))
    return df, df.agg(F.max("loaded_at").cast("string")).head()[0] or watermark


def split_by_arrival(
    df: DataFrame, cutoffs: Sequence[date | datetime]
) -> list[DataFrame]:
    """Split a feed by ``loaded_at`` into one batch before each ascending cutoff, plus one for the remaining rows."""
    batches = []
    for start, end in pairwise([None, *cutoffs, None]):
        batch_df = (
            df
            if start is None
            else df.filter(col("loaded_at") >= timestamp_ntz_literal(start))
        )
        batches.append(
            batch_df
            if end is None
            else batch_df.filter(col("loaded_at") < timestamp_ntz_literal(end))
        )
    return batches


def _build_cast_exprs(columns: Columns) -> list[str]:
    return [f"cast({name} as {dtype}) as {name}" for name, dtype in columns.items()]
