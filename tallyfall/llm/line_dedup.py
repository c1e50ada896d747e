"""Incremental, reversible deduplication of lines that occur in many documents.

A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased. A key that meets
the minimum length and document frequency is common: it is retained only in the document with the largest id.

The index never modifies the documents. It has three tables, which store each key as the first half of its SHA-256:

- ``references``: the mapping from keys to the documents that contain them;
- ``counts``: each key's exact document count and ``keeper``, the id of the document that retains it;
- ``filters``: one cuckoo filter of common keys per shard.

The filters prefilter lines at a cost of a few bytes per common key, so only candidates are joined to the counts.
The counts in turn determine exactly when a key enters or leaves its filter, which makes filter deletions safe.
They also allow the filters to be resharded as the corpus grows, so that each stays small.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from hashlib import sha256
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    crc32,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from tallyfall.functions.frames import create_small_dataframe
from tallyfall.functions.joins import lookup_join
from tallyfall.llm.batches import (
    Columns,
    with_computed_columns,
    select_id_and_text,
    iter_chunks,
    map_batches,
    distribute_package,
)
from tallyfall.llm.cuckoo import CuckooFilter
from tallyfall.session import get_shuffle_partitions
from tallyfall.sources.folders import Folder
from tallyfall.sources.scratch import materialize

_TABLE_SCHEMAS = {
    "references": "key binary, doc_id long",
    "counts": "key binary, n_docs long, keeper long",
    "filters": "shard int, content binary",
}
_SETTINGS_FILE = "settings.json"
_MAX_PROBES_PER_GROUP = 500_000


@dataclass(frozen=True)
class LineDedupSettings:
    """Thresholds for common lines, and filter sharding settings. Sharding does not affect results.

    An index starts with ``shards`` filters, by default one per shuffle partition, and reshards whenever they
    would average over ``keys_per_shard`` keys. With the default, each filter takes 1-2 MB.
    """

    min_chars: int = 40
    min_docs: int = 5
    shards: int | None = None
    keys_per_shard: int = 250_000

    def key(self, line: bytes) -> bytes | None:
        """Return the digest of the normalised line, or None if it has fewer than ``min_chars`` code points."""
        key = line.strip().lower()
        return (
            sha256(key).digest()[:16] if len(key.decode()) >= self.min_chars else None
        )


def deduplicate_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Index and deduplicate a corpus in one call. See :meth:`LineIndex.deduplicate` for the output."""
    references = materialize(
        _extract_line_references(docs, settings).distinct(), "line-references"
    )
    return _remove_duplicate_lines(
        docs,
        LineIndex.empty(docs.sparkSession, settings)
        .add(references)
        .surplus(references),
        settings,
    )


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the line keys in a corpus, ``n_common`` of which are common.

    Updates return a new index and write only the affected rows and filters. A full filter rebuild happens at
    most once each time the number of common keys doubles.
    """

    settings: LineDedupSettings
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    n_common: int = 0

    @classmethod
    def empty(
        cls, spark: SparkSession, settings: LineDedupSettings = LineDedupSettings()
    ) -> Self:
        """Create an empty index."""
        settings = replace(
            settings, shards=settings.shards or get_shuffle_partitions(spark)
        )
        return cls(
            settings,
            **{
                name: create_small_dataframe(spark, [], ddl).limit(0)
                for name, ddl in _TABLE_SCHEMAS.items()
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the index saved at ``path``."""
        settings = LineDedupSettings(
            **json.loads(Folder(spark, path).read_text(_SETTINGS_FILE))
        )
        tables = {
            name: spark.read.schema(ddl).parquet(f"{path}/{name}")
            for name, ddl in _TABLE_SCHEMAS.items()
        }
        index = cls(settings, **tables)
        return replace(index, n_common=index._common_keys().count())

    def save(self, path: str) -> Self:
        """Write a full snapshot of the index to a new directory and return the index reloaded from it."""
        spark = self.counts.sparkSession
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        Folder(spark, path).publish_text(
            _SETTINGS_FILE, json.dumps(asdict(self.settings))
        )
        return self.load(spark, path)

    def insert(self, docs: DataFrame) -> Self:
        """Add documents to the index. Inserts are idempotent; to replace a document's text, delete it first."""
        incoming_refs = materialize(
            _extract_line_references(docs, self.settings).distinct(), "line-references"
        )
        # This join order lets Spark broadcast a small batch and avoid shuffling the index.
        existing_refs = self.references.join(
            incoming_refs, ["key", "doc_id"], "left_semi"
        )
        return self.add(
            materialize(
                incoming_refs.join(existing_refs, ["key", "doc_id"], "left_anti"),
                "line-references",
            )
        )

    def add(self, references: DataFrame) -> Self:
        """Add ``(key, doc_id)`` rows, which must be distinct and not already in the index."""
        increments = references.groupBy("key").agg(
            F.count("*").alias("change"), F.max("doc_id").alias("newest")
        )
        changes = increments.join(self.counts, "key", "left").withColumn(
            "keeper", greatest("keeper", "newest")
        )
        return self._changed(self.references.unionByName(references), changes)

    def delete(self, docs: DataFrame) -> Self:
        """Remove documents from the index by ``doc_id``, as if they had never been inserted.

        Lines that fall below the threshold, or whose keeper is deleted, reappear in the next :meth:`deduplicate`.
        Unknown ids are ignored.
        """
        deleted_ids = materialize(
            docs.select(col("doc_id").cast("long")).distinct(), "deleted-ids"
        )
        remaining_refs = self.references.join(deleted_ids, "doc_id", "left_anti")
        deleted_refs = self.references.join(deleted_ids, "doc_id", "left_semi")
        decrements = materialize(
            deleted_refs.groupBy("key").agg((-F.count("*")).alias("change")),
            "line-losses",
        )
        affected_refs = lookup_join(
            remaining_refs,
            decrements,
            ["key"],
            "left_semi",
            spread_by="doc_id",
            probe=self.references,
        )
        keepers = affected_refs.groupBy("key").agg(F.max("doc_id").alias("keeper"))
        return self._changed(
            remaining_refs,
            decrements.join(self.counts.drop("keeper"), "key").join(
                keepers, "key", "left"
            ),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove common lines retained by another document from ``text``, and add ``n_lines`` and ``n_dropped``.

        Null or empty text counts as one empty line and is returned empty. Rows that share an id count as one
        document. Rows with a null id are not counted and keep all their lines. Lines are never truncated for
        comparison. All rows and other columns are preserved; existing ``n_lines`` and ``n_dropped`` are overwritten.
        """
        references = materialize(
            _extract_line_references(docs, self.settings), "line-references"
        )
        return _remove_duplicate_lines(docs, self.surplus(references), self.settings)

    def surplus(self, references: DataFrame) -> DataFrame:
        """Return the ``(key, doc_id)`` rows whose key is common and retained by another document."""
        candidates = materialize(self._screen(references), "line-suspects")
        confirmed = lookup_join(
            candidates,
            self._common_keys().select("key", "keeper"),
            ["key"],
            "inner",
            spread_by="doc_id",
        )
        return confirmed.filter(col("doc_id") != col("keeper")).select("key", "doc_id")

    def _common_keys(self) -> DataFrame:
        return self.counts.filter(col("n_docs") >= self.settings.min_docs)

    def _screen(self, references: DataFrame) -> DataFrame:
        """Return references that pass their shard's filter. Skewed shards are salted and their filters replicated."""
        probes = references.withColumns(self._placement())
        probe_counts = dict(probes.groupBy("shard").count().collect())
        group_size = min(
            _MAX_PROBES_PER_GROUP,
            1.5 * sum(probe_counts.values()) / self.settings.shards + 1,
        )
        rows = [
            (shard, math.ceil(count / group_size))
            for shard, count in probe_counts.items()
        ]
        slice_counts = broadcast(
            create_small_dataframe(
                references.sparkSession, rows, "shard int, slices int"
            )
        )
        probes = probes.join(slice_counts, "shard").withColumn(
            "slice", pmod(F.hash("doc_id"), "slices")
        )
        filters = self.filters.join(slice_counts, "shard").withColumn(
            "slice", expr("explode(sequence(0, slices - 1))")
        )
        distribute_package(references.sparkSession)
        probes, filters = (
            df.drop("slices").groupBy("shard", "slice") for df in (probes, filters)
        )
        return probes.cogroup(filters).applyInArrow(
            _probe_filter, _TABLE_SCHEMAS["references"]
        )

    def _changed(self, references: DataFrame, changes: DataFrame) -> Self:
        """Apply ``changes``, whose rows hold a ``key``, its previous ``n_docs``, a count ``change`` and its new ``keeper``."""
        n_docs = coalesce("n_docs", lit(0)) + col("change")
        changes = materialize(
            changes.select("key", n_docs.alias("n_docs"), "keeper", "change"),
            "line-counts",
        )
        unchanged_counts = self.counts.join(changes, "key", "left_anti")
        counts = unchanged_counts.unionByName(
            changes.filter(col("n_docs") > 0).drop("change")
        )

        is_common = col("n_docs") >= self.settings.min_docs
        was_common = col("n_docs") - col("change") >= self.settings.min_docs
        n_common_delta = changes.select(
            count_if(is_common) - count_if(was_common)
        ).head()[0]
        new_index = replace(
            self,
            references=references,
            counts=counts,
            n_common=self.n_common + n_common_delta,
        )
        if new_index.n_common > self.settings.shards * self.settings.keys_per_shard:
            return new_index._resharded()

        new_filters = self._updated_filters(
            changes.filter(is_common != was_common), self.filters
        )
        overflowed_shards = new_filters.filter(isnull("content")).select("shard")
        if not overflowed_shards.isEmpty():
            shard_keys = (
                new_index._common_keys()
                .withColumns(self._placement())
                .join(broadcast(overflowed_shards), "shard")
            )
            rebuilt_filters = self._updated_filters(shard_keys, self.filters.limit(0))
            new_filters = new_filters.filter(isnotnull("content")).unionByName(
                rebuilt_filters
            )
        filters = self.filters.join(
            broadcast(new_filters.select("shard")), "shard", "left_anti"
        ).unionByName(new_filters)
        return replace(new_index, filters=filters)

    def _resharded(self) -> Self:
        """Return the index with its filters rebuilt across enough shards for the common keys to double."""
        shards = math.ceil(2 * self.n_common / self.settings.keys_per_shard)
        new_index = replace(self, settings=replace(self.settings, shards=shards))
        return replace(
            new_index,
            filters=new_index._updated_filters(
                self._common_keys(), self.filters.limit(0)
            ),
        )

    def _updated_filters(
        self, changed_keys: DataFrame, filters: DataFrame
    ) -> DataFrame:
        """Return updated filters for shards whose keys crossed the threshold. ``content`` is null on overflow."""
        is_insert = (col("n_docs") >= self.settings.min_docs).alias("enters")
        moves = changed_keys.withColumns(self._placement()).select(
            "shard", "hash", is_insert
        )
        distribute_package(changed_keys.sparkSession)
        cogrouped = moves.groupBy("shard").cogroup(filters.groupBy("shard"))
        return materialize(
            cogrouped.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"]),
            "line-filters",
        )

    def _placement(self) -> dict[str, Column]:
        shard = pmod(crc32("key"), lit(self.settings.shards)).cast("int")
        return {"shard": shard, "hash": xxhash64("key")}


def _extract_line_references(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return one ``(key, doc_id)`` row per distinct key in each input row with a non-null id."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "text"):
            texts = chunk["text"].cast(pa.binary()).to_pylist()
            distinct_keys = [
                sorted(set(map(settings.key, text.split(b"\n"))) - {None})
                for text in texts
            ]
            key_lists = pa.array(distinct_keys, pa.list_(pa.binary()))
            yield key_lists.flatten(), chunk["doc_id"].take(
                key_lists.value_parent_indices()
            )

    return map_batches(
        select_id_and_text(docs).filter(isnotnull("doc_id")),
        extract_keys,
        _TABLE_SCHEMAS["references"],
    )


def _remove_duplicate_lines(
    docs: DataFrame, duplicate_refs: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    def drop_lines(text: bytes, keys: set[bytes]) -> tuple[bytes, int, int]:
        lines = text.split(b"\n")
        retained_lines = (
            [line for line in lines if settings.key(line) not in keys]
            if keys
            else lines
        )
        return b"\n".join(retained_lines), len(lines), len(lines) - len(retained_lines)

    def deduplicate_batch(texts: pa.Array, key_lists: pa.Array) -> Columns:
        rows = zip(
            texts.cast(pa.binary()).to_pylist(), key_lists.to_pylist(), strict=True
        )
        return zip(
            *(drop_lines(text, set(doc_keys or ())) for text, doc_keys in rows),
            strict=True,
        )

    # Make the temporary column names longer than any input column name to avoid collisions.
    id_col, keys_col = (
        name + "_" * max(map(len, docs.columns)) for name in ("owner", "keys")
    )
    keys_by_doc = materialize(
        duplicate_refs.groupBy("doc_id").agg(collect_set("key")).toDF(id_col, keys_col),
        "surplus-lines",
    )
    # Never broadcast: repeated keys compress so well that the on-disk size is misleading. A hash join avoids a sort.
    joined = docs.join(
        keys_by_doc.hint("shuffle_hash"), col("doc_id") == col(id_col), "left"
    )
    return with_computed_columns(
        joined,
        deduplicate_batch,
        "text string, n_lines long, n_dropped long",
        col(keys_col),
    ).drop(id_col, keys_col)


def _probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
    references = probes.select(["key", "doc_id"])
    if not (len(probes) and len(filters)):
        return references.slice(0, 0)
    return references.filter(
        CuckooFilter(filters["content"][0].as_py()).may_hold(probes["hash"].to_numpy())
    )


def _update_filter(moves: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(moves):
        return filters.slice(0, 0)
    hashes = moves["hash"].to_numpy()
    is_insert = moves["enters"].to_numpy()
    if len(filters):
        cuckoo_filter = CuckooFilter(filters["content"][0].as_py())
        cuckoo_filter.delete(hashes[~is_insert])
        content = (
            cuckoo_filter.to_bytes()
            if cuckoo_filter.insert(hashes[is_insert])
            else None
        )
    else:
        content = CuckooFilter.of(hashes).to_bytes()
    return pa.table(
        {
            "shard": moves["shard"].slice(0, 1),
            "content": pa.array([content], pa.binary()),
        }
    )
