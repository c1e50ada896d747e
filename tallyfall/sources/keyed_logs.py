"""Merge-on-read upserts, backed by append-only Spark bucketed tables."""

from collections.abc import Sequence
from hashlib import sha256
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyfall.functions.joins import estimate_input_bytes
from tallyfall.session import get_shuffle_partitions
from tallyfall.sources.tables import COMPRESSION, Table, TableVersion

_SLICES = 32
_SMALL_INPUT_BYTES = 32 << 20


class KeyedLog(Table):
    """An append-only table where the rows with the highest ``revision`` are current for each ``key``.

    Files are bucketed by a hash of the key, so all revisions of a key share a bucket. Looking up a batch's
    keys shuffles only the batch, and selecting the latest revisions needs no shuffle. The bucket count is the
    value of ``spark.sql.shuffle.partitions`` at the first write. If that is unset and the input is small,
    there is one bucket per core.

    ``present`` is a SQL predicate that a key's latest row must satisfy to be returned. ``found_by`` is the
    subset of key columns used for lookups; the rows for each lookup value are salted across several buckets.

    With ``by_key``, files are bucketed by the key columns instead of a stored hash. Grouping the table by its
    key then needs no shuffle, and rows that were just grouped by it are written without another shuffle.
    The trade-off is that lookups cannot filter keys that contain a null, so they return all such keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        *,
        present: str = "true",
        found_by: Sequence[str] = (),
        by_key: bool = False,
    ) -> None:
        if by_key and found_by:
            raise ValueError(
                "A table that is bucketed by its whole key cannot be searched by a part of it"
            )
        super().__init__(spark, path)
        self.key = list(key)
        self._present = present
        self._found_by = list(found_by or key)
        self._slices = _SLICES if found_by else 1
        self._by_key = by_key
        self._declared: dict[str, set[str]] = {}

    def append(self, df: DataFrame, **metadata: Any) -> None:
        """Append rows. Without an explicit ``revision``, they supersede all earlier rows with the same key."""
        super().append(self._stamped(df), **metadata)

    def replace(self, df: DataFrame, **metadata: Any) -> None:
        super().replace(self._stamped(df), **metadata)

    def compact(self) -> None:
        """Rewrite the table without superseded rows, using the session's shuffle partition count as the bucket count.

        Compaction never runs automatically. Call it between runs, once downstream tables have caught up.
        """
        self.replace(self._newest(self.entries()).drop("key_hash"), **self.notes())

    def entries(self, for_keys: DataFrame | None = None) -> DataFrame:
        """Return all appended rows with their ``revision``, optionally filtered to the keys in ``for_keys``."""
        df = super().read()
        if for_keys is None:
            return df
        if self._bucketed_by(self._current()) == self.key:
            keys_df = (
                for_keys.select(*self.key)
                .distinct()
                .repartition(self._current().buckets, *self.key)
            )
            joined_df = df.join(
                keys_df.withColumn("wanted", lit(True)).hint("shuffle_hash"),
                self.key,
                "left",
            )
            has_null_key = " or ".join(f"{column} is null" for column in self.key)
            return joined_df.filter(f"wanted or {has_null_key}").select(*df.columns)
        salted_df = for_keys.select(
            *self._found_by, expr(f"explode(sequence(0, {self._slices - 1})) as slice")
        )
        key = struct(*self._found_by)
        keys_df = salted_df.select(
            self._key_hash(col("slice")).alias("wanted_hash"),
            array(key).alias("wanted"),
        )
        bucketed_keys_df = (
            keys_df.distinct()
            .repartition(self._current().buckets, "wanted_hash")
            .hint("shuffle_hash")
        )
        # Match keys with array_contains: an equality would become a join key and shuffle the stored rows.
        join_condition = (col("key_hash") == col("wanted_hash")) & array_contains(
            "wanted", key
        )
        return df.join(bucketed_keys_df, join_condition, "left_semi")

    def read(
        self, for_keys: DataFrame | None = None, among: Column | None = None
    ) -> DataFrame:
        """Return the latest rows for each key, considering only entries that satisfy ``among`` if given."""
        df = (
            self.entries(for_keys)
            if among is None
            else self.entries(for_keys).filter(among)
        )
        return self._newest(df).filter(self._present).drop("key_hash", "revision")

    def as_sql(self) -> str:
        version = self._finished()
        ranked_sql = f"select *, {self._recency(version)} as recency from ({self._select(version, list(version.segments))})"
        select_list = ", ".join(
            f"`{name}`"
            for name in version.columns().names
            if name not in ("key_hash", "revision")
        )
        return f"select {select_list} from ({ranked_sql}) where recency = 1 and ({self._present})"

    def _newest(self, df: DataFrame) -> DataFrame:
        version = self._current()
        if len(version.segments) < 2:
            return df
        return (
            df.withColumn("recency", expr(self._recency(version)))
            .filter("recency = 1")
            .drop("recency")
        )

    def _recency(self, version: TableVersion) -> str:
        partition_columns = dict.fromkeys([*self._bucketed_by(version), *self.key])
        return f"rank() over (partition by {', '.join(partition_columns)} order by revision desc)"

    def _bucketed_by(self, version: TableVersion) -> list[str]:
        """Return the bucketing columns, which are fixed from the first write until the table is replaced."""
        by_key = (
            "key_hash" not in version.columns().names
            if version.schema
            else self._by_key
        )
        return self.key if by_key else ["key_hash"]

    def _stamped(self, df: DataFrame) -> DataFrame:
        if "revision" not in df.columns:
            df = df.withColumn("revision", lit(self.version() + 1))
        return df.select(
            "*", self._key_hash(pmod(F.hash(*self.key), lit(self._slices)))
        )

    def _key_hash(self, salt: Column) -> Column:
        return xxhash64(*self._found_by, salt).alias("key_hash")

    def _scan(self, version: TableVersion, segments: Sequence[str]) -> DataFrame:
        return self.spark.sql(self._select(version, segments))

    def _add_segment(
        self, version: TableVersion, df: DataFrame, writes: int = 1
    ) -> str:
        segment_df = (
            df.drop("key_hash") if self._bucketed_by(version) == self.key else df
        )
        return super()._add_segment(version, segment_df, writes)

    def _bucket_count(self, initial_df: DataFrame) -> int:
        if num_partitions := self.spark.conf.get("spark.sql.shuffle.partitions", None):
            return int(num_partitions)
        cores = self.spark.sparkContext.defaultParallelism
        return (
            cores
            if estimate_input_bytes(initial_df) <= _SMALL_INPUT_BYTES
            else max(cores, get_shuffle_partitions(self.spark))
        )

    def _write(self, version: TableVersion, segment: str, df: DataFrame) -> None:
        version.buckets = version.buckets or self._bucket_count(df)
        bucketed_df = df.repartition(version.buckets, *self._bucketed_by(version))
        bucketed_df.withColumn("segment", lit(segment)).write.insertInto(
            self._declare(version, [])
        )

    def _select(self, version: TableVersion, segments: Sequence[str]) -> str:
        segments_sql = ", ".join(f"'{segment}'" for segment in segments) or "null"
        return f"select * except (segment) from {self._declare(version, segments)} where segment in ({segments_sql})"

    def _declare(self, version: TableVersion, segments: Sequence[str]) -> str:
        """Register the files in the session catalog so Spark knows they are bucketed, and return the table name."""
        location = self._data.uri()
        schema = version.columns()
        table_id = sha256(
            f"{location} {schema.simpleString()} {version.buckets}".encode()
        ).hexdigest()[:24]
        table_name = f"spark_catalog.default.tallyfall_log_{table_id}"
        if table_name not in self._declared:
            escaped_location = location.replace("'", "\\'")
            self.spark.sql(
                f"create table if not exists {table_name} ({schema.toDDL()}, segment string) using parquet"
                f" options (compression '{COMPRESSION}')"
                f" partitioned by (segment) clustered by ({', '.join(self._bucketed_by(version))})"
                f" into {version.buckets} buckets location '{escaped_location}'"
            )
        registered = self._declared.setdefault(table_name, set())
        if partition_specs := " ".join(
            f"partition (segment = '{segment}')"
            for segment in segments
            if segment not in registered
        ):
            self.spark.sql(
                f"alter table {table_name} add if not exists {partition_specs}"
            )
            registered.update(segments)
        return table_name
