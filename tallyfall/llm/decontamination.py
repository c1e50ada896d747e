"""Detect short benchmark items in long documents using MinHash containment search over size partitions.

Containment is the fraction of an item's distinct word shingles that also occur in the document. For a given
containment, Jaccard similarity falls as the document gets longer, so no single signature length suits all
pairs. As in LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), documents and items are therefore partitioned
by shingle count, here in powers of two. For each pair of partitions, the minimum overlap that meets the
threshold determines how many signature slots are compared.

Signatures use one-permutation hashing: the leading bits of a shingle's hash select a slot, and each slot keeps
its minimum hash. A single sort therefore yields a text's signatures at every length. Pairs that collide in a
slot are verified, first on all their hashes and then on their words, so there are no false positives.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    struct,
    xxhash64,
)

from tallyfall.functions.frames import create_small_dataframe, union_all
from tallyfall.llm.batches import (
    Columns,
    select_id_and_text,
    iter_chunks,
    map_batches,
    concat_ranges,
    run_start_mask,
    sanitised_text,
)
from tallyfall.llm.hashing import GOLDEN_RATIO_64, mix64, hash_spans
from tallyfall.llm.text_signals import iter_word_ngrams
from tallyfall.sources.scratch import materialize

_MATCH_SCHEMA = "doc_id long, text_hash long, item_id long, containment double"
_HASH_BITS = 44
_PARTITIONS = 32
_MIN_ITEM_BYTES = 64
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
_ASCII_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class Search:
    """Search parameters: shingle width, containment threshold and allowed false negative rate at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-9

    def slot_bits(self, doc_partition: int, item_partition: int) -> int:
        """Return log2 of the signature length for shingle counts up to ``2 ** partition``."""
        min_overlap = max(1, math.floor(self.threshold * (2**item_partition // 2 + 1)))
        max_union_size = 2**doc_partition + 2**item_partition
        for bits in range(_HASH_BITS):
            load_factor = max_union_size / 2**bits
            slot_min_prob = -math.expm1(-load_factor) / load_factor
            if (1 - slot_min_prob) ** min_overlap <= self.miss_chance:
                return bits
        return _HASH_BITS


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: Search = Search(),
    *,
    block_bytes: int = 4 * 2**20,
    blocks_per_scan: int = 8,
) -> DataFrame:
    """Return ``(doc_id, text_hash, item_id, containment)`` for each benchmark item found in a document.

    Words are lowercased runs of letters and digits. An item shorter than one shingle must occur in full, and
    null texts or texts without words match nothing. ``text_hash`` distinguishes rows with duplicate or null ids.

    Items are indexed in blocks of about ``block_bytes``. Each scan matches the documents against
    ``blocks_per_scan`` blocks, which bounds the broadcast size, and does not shuffle the documents. Neither
    setting affects the result.
    """
    if blocks_per_scan < 1:
        raise ValueError("blocks_per_scan must be at least 1")
    spark = docs_df.sparkSession
    texts_df = select_id_and_text(docs_df).withColumn("text_hash", xxhash64("text"))
    items_df = benchmark_df.select(
        col("item_id").cast("long"), sanitised_text().alias("text")
    )
    match_dfs = [create_small_dataframe(spark, [], _MATCH_SCHEMA).limit(0)]
    indexed_blocks = (
        _build_indexes(block, search)
        for block in _iter_item_blocks(items_df.toLocalIterator(), block_bytes)
    )
    while scan_blocks := list(islice(indexed_blocks, blocks_per_scan)):
        indexes = spark.sparkContext.broadcast(list(chain.from_iterable(scan_blocks)))
        match_dfs.append(
            materialize(
                map_batches(texts_df, partial(_match_batches, indexes), _MATCH_SCHEMA),
                "leaks",
            )
        )
        indexes.destroy()
    return union_all(match_dfs).distinct()


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, search: Search = Search()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matching ``items`` and maximum ``containment``.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Long texts are not truncated.
    Duplicate rows each get a result, while item ids are deduplicated. An item with a null id flags the document
    but is not listed in ``items``. Other input columns are dropped.
    """
    matches_df = (
        find_contamination(docs_df, benchmark_df, search)
        .groupBy(struct("doc_id", "text_hash").alias("identity"))
        .agg(
            array_sort(collect_set("item_id")).alias("items"),
            F.max("containment").alias("containment"),
        )
    )
    doc_keys_df = select_id_and_text(docs_df).select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("identity")
    )
    return doc_keys_df.join(matches_df, "identity", "left").select(
        "identity.doc_id",
        isnotnull("containment").alias("contaminated"),
        coalesce("items", array()).alias("items"),
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, search: Search = Search()
) -> DataFrame:
    """Return the rows that :func:`flag_contaminated` would not flag, preserving all columns and duplicates."""
    matches_df = find_contamination(docs_df, benchmark_df, search)
    join_condition = docs_df["doc_id"].eqNullSafe(matches_df["doc_id"]) & (
        xxhash64(sanitised_text()) == matches_df["text_hash"]
    )
    return docs_df.join(matches_df, join_condition, "left_anti")


class _Signatures:
    """The distinct shingle hashes of a batch of texts, sorted by text index and then by hash.

    A hash belongs to every signature of its text with at least ``2 ** bits`` slots, because at those lengths
    it is the minimum in its slot.
    """

    def __init__(self, texts: list[bytes], width: int) -> None:
        data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        word_boundaries = np.flatnonzero(np.diff(data != 32)) + 1
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        word_hashes = hash_spans(data, starts, ends)
        word_offsets = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        word_text_ids = np.repeat(
            np.arange(len(texts), dtype=np.uint64), np.diff(word_offsets)
        )

        num_shingles = max(len(word_hashes) - width + 1, 0)
        shingle_hashes = np.zeros(num_shingles, np.uint64)
        for offset in range(width):
            shingle_hashes = (
                shingle_hashes * np.uint64(GOLDEN_RATIO_64)
                + word_hashes[offset : offset + num_shingles]
            )
        shingle_text_ids = word_text_ids[:num_shingles]
        keys = (shingle_text_ids << _HASH_BITS) | (
            mix64(shingle_hashes) >> (64 - _HASH_BITS)
        )
        keys = np.sort(keys[shingle_text_ids == word_text_ids[width - 1 :]])
        keys = keys[run_start_mask(keys)]

        self.owners = (keys >> _HASH_BITS).astype(np.int64)
        self.hashes = keys & np.uint64(2**_HASH_BITS - 1)
        self.bits = np.zeros(len(keys), np.int8)
        self.bits[1:] = np.maximum(
            _HASH_BITS + 1 - _bit_lengths(keys[1:] ^ keys[:-1]), 0
        )
        self.sizes = np.bincount(self.owners, minlength=len(texts))
        self.sizes_with_repeats = np.maximum(np.diff(word_offsets) - width + 1, 0)
        self.partitions = _bit_lengths(np.maximum(self.sizes - 1, 0))

    def hashes_of(self, text_idx: int) -> np.ndarray:
        """Return all shingle hashes of the text at ``text_idx``."""
        return self.hashes[
            slice(*np.searchsorted(self.owners, [text_idx, text_idx + 1]))
        ]


class _ItemIndex:
    """An inverted index, sorted by hash, over the signatures of items with the same shingle width."""

    def __init__(
        self, ids: list[int | None], texts: list[bytes], width: int, search: Search
    ) -> None:
        self._ids = ids
        self._texts = texts
        self.width = width
        self._search = search
        signatures = _Signatures(texts, width)
        order = np.argsort(signatures.hashes)
        self._hashes = signatures.hashes[order]
        self._items = signatures.owners[order]
        self._bits = signatures.bits[order]
        self._partitions = signatures.partitions
        self._sizes = signatures.sizes
        self._sizes_with_repeats = signatures.sizes_with_repeats

    def matches(
        self, texts: list[bytes], signatures: _Signatures
    ) -> Iterator[tuple[int, int | None, float]]:
        """Yield the document index, item id and exact containment of each match."""
        for doc_idx, candidates in self._candidates(signatures):
            filtered_candidates = self._within_reach(
                candidates, signatures.hashes_of(doc_idx)
            )
            if not len(filtered_candidates):
                continue
            shingles_by_item = {
                item: set(self._shingles(self._texts[item]))
                for item in filtered_candidates
            }
            shared_shingles = (
                set()
                .union(*shingles_by_item.values())
                .intersection(self._shingles(texts[doc_idx]))
            )
            for item, shingles in shingles_by_item.items():
                if (
                    containment := len(shingles & shared_shingles) / len(shingles)
                ) >= self._search.threshold:
                    yield doc_idx, self._ids[item], containment

    @cached_property
    def _slot_bits(self) -> np.ndarray:
        """Lookup table of slot bits by document partition and item partition; zero for empty item partitions."""
        table = np.zeros((_PARTITIONS, _PARTITIONS), np.int8)
        for item_partition in np.unique(self._partitions).tolist():
            table[:, item_partition] = [
                self._search.slot_bits(doc_partition, item_partition)
                for doc_partition in range(_PARTITIONS)
            ]
        return table

    def _candidates(self, signatures: _Signatures) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each document index with the items that collide with it in a slot, at their partitions' signature length."""
        max_bits = self._slot_bits.max(axis=1)[signatures.partitions]
        probes = np.flatnonzero(signatures.bits <= max_bits[signatures.owners])
        starts = np.searchsorted(self._hashes, signatures.hashes[probes])
        is_indexed = self._hashes.take(starts, mode="clip") == signatures.hashes[probes]
        probes = probes[is_indexed]
        starts = starts[is_indexed]
        counts = (
            np.searchsorted(self._hashes, signatures.hashes[probes], "right") - starts
        )
        for group in np.split(
            np.arange(len(probes)),
            np.flatnonzero(run_start_mask(signatures.owners[probes])),
        )[1:]:
            doc_idx = int(signatures.owners[probes[group[0]]])
            postings = concat_ranges(starts[group], counts[group])
            items = self._items[postings]
            slot_bits = self._slot_bits[
                signatures.partitions[doc_idx], self._partitions[items]
            ]
            is_collision = (
                np.maximum(
                    np.repeat(signatures.bits[probes[group]], counts[group]),
                    self._bits[postings],
                )
                <= slot_bits
            )
            if is_collision.any():
                yield doc_idx, np.flatnonzero(np.bincount(items[is_collision]))

    def _within_reach(
        self, candidates: np.ndarray, doc_hashes: np.ndarray
    ) -> np.ndarray:
        """Return the candidates whose upper bound on containment meets the threshold.

        The bound holds because each missing hash implies a missing shingle. Pruning matters because items often
        share a template, so a single boilerplate phrase can produce thousands of candidates.
        """
        starts = np.searchsorted(self._hashes, doc_hashes)
        postings = concat_ranges(
            starts, np.searchsorted(self._hashes, doc_hashes, "right") - starts
        )
        num_missing = (
            self._sizes[candidates]
            - np.bincount(self._items[postings], minlength=len(self._ids))[candidates]
        )
        max_shingles = self._sizes_with_repeats[candidates]
        return candidates[
            (max_shingles - num_missing) / max_shingles >= self._search.threshold
        ]

    def _shingles(self, text: bytes) -> Iterator[tuple[bytes, ...]]:
        return iter_word_ngrams(text.split(), self.width)


def _iter_item_blocks(items: Iterable[Row], block_bytes: int) -> Iterator[list[Row]]:
    block, size = [], 0
    for item in items:
        block.append(item)
        size += max(len(item.text.encode()), _MIN_ITEM_BYTES)
        if size >= block_bytes or len(block) == 2 ** (64 - _HASH_BITS):
            yield block
            block, size = [], 0
    if block:
        yield block


def _build_indexes(items: list[Row], search: Search) -> list[_ItemIndex]:
    items_by_width: dict[int, tuple[list, list]] = {}
    for item, text in zip(
        items, _normalise_texts(pa.array([item.text for item in items])), strict=True
    ):
        if width := min(len(text.split()), search.shingle_words):
            ids, texts = items_by_width.setdefault(width, ([], []))
            ids.append(item.item_id)
            texts.append(text)
    return [
        _ItemIndex(ids, texts, width, search)
        for width, (ids, texts) in items_by_width.items()
    ]


def _match_batches(
    indexes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text"):
        if matches := list(
            _find_contained_items(_normalise_texts(chunk["text"]), indexes.value)
        ):
            row_indices, item_ids, containments = zip(*matches, strict=True)
            yield *chunk.select(["doc_id", "text_hash"]).take(
                list(row_indices)
            ).columns, item_ids, containments


def _find_contained_items(
    texts: list[bytes], indexes: list[_ItemIndex]
) -> Iterator[tuple[int, int | None, float]]:
    """Yield matches from all indexes. Signatures are computed once per shingle width and reused across blocks."""
    for width in {index.width for index in indexes}:
        signatures = _Signatures(texts, width)
        for index in indexes:
            if index.width == width:
                yield from index.matches(texts, signatures)


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts and replace non-alphanumeric characters with spaces."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return [
        text.translate(_ASCII_SEPARATORS_TO_SPACES)
        for text in normalised.cast(pa.binary()).to_pylist()
    ]


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
