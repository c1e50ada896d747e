"""Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones are durable. Instead, Spark writes
each change to a new directory (a *segment*), then a small journal entry commits the list of segments that
make up the table. A failed job leaves only an unreferenced directory that readers ignore. Files are never
deleted or modified. Concurrent writers are not supported.

    <table>/journal/0000000002.json
    <table>/data/segment=v0000000002-9f3a1c/[report_month=2025-01-01/]part-*.parquet
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallyfall.sources.folders import Folder, Journal

# The large tables consist mostly of opaque IDs, which Snappy (Spark's default) compresses poorly.
COMPRESSION = "zstd"

_COMPACTION_FAN_IN = 16


class TableNotFoundError(LookupError):
    """Raised when a table has no committed version."""


@dataclass
class TableVersion:
    """Table metadata stored in one journal entry. ``segments`` maps each segment to its number of writes."""

    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    segments: dict[str, int] = field(default_factory=dict)
    rewritten: dict[str, str] = field(default_factory=dict)
    buckets: int | None = None
    notes: dict[str, Any] = field(default_factory=dict)

    def columns(self) -> StructType:
        """Return the stored schema with all fields nullable."""
        return StructType.fromJson(self.schema).toNullable()


class Table:
    """A versioned Parquet table, optionally partitioned by a date column and sorted within each file.

    Writes are rebalanced by the partition column, or by ``gather_by`` if set: a SQL expression over the
    partition column that routes several table partitions to the same tasks.

    Every write accepts ``notes``: JSON metadata, such as load progress, committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: str | None = None,
        gather_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.partition_by = partition_by
        self.gather_by = gather_by
        self.sort_by = list(sort_by)
        self._data = Folder(spark, f"{path}/data")
        self._journal = Journal(spark, f"{path}/journal")

    def version(self) -> int:
        """Return the current version, which is the number of commits."""
        return self._current().number

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version() > 0

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata of the current version."""
        return self._current().notes

    def read(self) -> DataFrame:
        """Return a snapshot of the current version. Later writes do not affect the returned DataFrame."""
        version = self._finished()
        return self._scan(version, list(version.segments))

    def as_sql(self) -> str:
        """Return a SQL query for the current snapshot, suitable for defining a persistent view."""
        version = self._finished()
        types = {
            column.name: column.dataType.simpleString() for column in version.columns()
        }
        casts = ", ".join(
            f"cast({name} as {dtype}) as {name}" for name, dtype in types.items()
        )
        null_casts = ", ".join(
            f"cast(null as {dtype}) as {name}" for name, dtype in types.items()
        )
        selects = []
        for segment in version.segments:
            stale = (
                " or ".join(
                    predicate
                    for newer, predicate in version.rewritten.items()
                    if segment < newer
                )
                or "false"
            )
            selects.append(
                f"select {casts} from parquet.`{self._data.uri(f'segment={segment}')}` where not ({stale})"
            )
        return " union all ".join(selects) or f"select {null_casts} where false"

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the table's data and commit metadata."""
        version = TableVersion(self.version())
        self._add_segment(version, df)
        self._commit(version, notes)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append and commit rows, then compact recent segments if enough have accumulated."""
        version = self._current()
        self._add_segment(version, df)
        self._commit(version, notes)
        self._fold_recent(version)

    def replace_partitions(
        self, partition_values: Sequence[date | None], df: DataFrame, **notes: Any
    ) -> None:
        """Overwrite the given partitions with the matching rows of ``df``, leaving other partitions unchanged."""
        version = self._current()
        literals = (
            f"date '{value}'" if value else "null" for value in partition_values
        )
        predicate = (
            " or ".join(f"{self.partition_by} <=> {literal}" for literal in literals)
            or "false"
        )
        version.rewritten[self._add_segment(version, df.filter(predicate))] = predicate
        self._commit(version, notes)

    def unused_folders(self) -> list[str]:
        """List unreferenced segment paths from old versions and failed writes, for a retention job to delete."""
        referenced = {f"segment={segment}" for segment in self._current().segments}
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names("segment=*")
            if name not in referenced
        ]

    def _current(self) -> TableVersion:
        return TableVersion(**self._journal.last()[1])

    def _finished(self) -> TableVersion:
        version = self._current()
        if not version.number:
            raise TableNotFoundError(f"No finished table at {self.path}")
        return version

    def _scan(self, version: TableVersion, segments: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(version.columns().add("segment", "string"))
        paths = [f"{self._data.path}/segment={segment}" for segment in segments]
        df = (
            reader.option("basePath", self._data.path).parquet(*paths)
            if paths
            else reader.parquet()
        )
        for segment, predicate in version.rewritten.items():
            df = df.filter(f"segment >= '{segment}' or not ({predicate})")
        return df.selectExpr(*(f"`{name}`" for name in version.columns().names))

    def _write(self, version: TableVersion, segment: str, df: DataFrame) -> None:
        partition_cols = [self.partition_by] if self.partition_by else []
        # Rebalancing keeps the file count per partition low while still splitting skewed partitions.
        if self.gather_by:
            df = (
                df.withColumn("_group", expr(self.gather_by))
                .hint("rebalance", "_group")
                .drop("_group")
            )
        elif partition_cols:
            df = df.hint("rebalance", *partition_cols)
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        df.write.parquet(
            f"{self._data.path}/segment={segment}",
            partitionBy=partition_cols,
            compression=COMPRESSION,
        )

    def _add_segment(
        self, version: TableVersion, df: DataFrame, write_count: int = 1
    ) -> str:
        version.schema = version.schema or df.schema.jsonValue()
        segment = f"v{version.number + 1:010d}-{uuid4().hex[:8]}"
        self._write(version, segment, df.to(version.columns()))
        if self._data.has_match(f"segment={segment}/[^_]*"):
            version.segments[segment] = write_count
        return segment

    def _commit(self, version: TableVersion, notes: dict[str, Any]) -> None:
        version.number += 1
        version.notes.update(notes)
        self._journal.add(version.number, asdict(version))

    def _fold_recent(self, version: TableVersion) -> None:
        """Run tiered compaction, recursively merging 16 segments of a similar tier. The first segment is excluded.

        This keeps the segment count low while rewriting each row only once per 16x growth in the number of writes.
        """
        recent = list(version.segments)[1:][-_COMPACTION_FAN_IN:]
        if (
            len(recent) == _COMPACTION_FAN_IN
            and version.segments[recent[0]] <= version.segments[recent[-1]]
        ):
            self._add_segment(
                version,
                self._scan(version, recent),
                sum(map(version.segments.pop, recent)),
            )
            self._commit(version, {})
            self._fold_recent(version)
