"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

A window is a substring of the minimum length. Duplicate windows are adjacent in a suffix array, but a single array
for the whole corpus would require shuffling every position. Instead, it is built in independent partitions:

1. A window's anchor (its minimizer) is the minimum hash of its fixed-length substrings. Equal windows have equal
   anchors, and consecutive windows usually share one, so a text splits into few segments with one anchor each.
2. Only the anchors are shuffled and counted. A segment with a unique anchor contains no duplicate window.
3. The remaining segments are grouped by anchor, and the suffixes starting at their windows are sorted and compared.
4. The segments of a skewed anchor are salted across several groups. Each group reports its own duplicates and emits
   one representative per distinct window. The representatives go through the same steps with the whole window as
   the anchor, until no anchor needs splitting.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyfall.functions.frames import union_all
from tallyfall.functions.joins import lookup_join
from tallyfall.llm.batches import (
    Columns,
    select_id_and_text,
    iter_chunks,
    map_batches,
    concat_ranges,
    run_start_mask,
    rebatch_by_key,
)
from tallyfall.llm.hashing import GOLDEN_RATIO_64, PrefixHashes, flatten_to_bytes
from tallyfall.llm.suffix_sort import sort_suffixes
from tallyfall.sources.scratch import freeing_shuffles, materialize

# A passage is a byte range of a document. The full-text hash distinguishes rows with duplicate or null ids.
_PASSAGE_SCHEMA = "doc_id long, text_hash long, start long, content binary"
_POSITION_BITS = 16


def remove_repeated_strings(
    docs: DataFrame, *, min_bytes: int = 200, max_group: int = 1024
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes`` bytes from every document.

    Returns each row's ``doc_id``, ``n_bytes``, ``removed`` byte ranges and concatenated ``kept`` bytes. Other
    columns are dropped. Ranges are maximal and sorted, with an exclusive ``end``. ``kept`` is binary because a
    range may end inside a multi-byte character.

    A byte is removed if it lies in a ``min_bytes`` substring that also starts at another position, in the same row
    or any other. All occurrences are removed, so duplicate rows are all emptied. Substrings never span documents
    and are matched against the original input. Null text is treated as empty. ``max_group`` bounds the number of
    segments sorted together and does not affect the result.
    """
    if not 0 < min_bytes < 2 ** (_POSITION_BITS - 1) or max_group < 2:
        raise ValueError("min_bytes must be from 1 to 32767, and max_group at least 2")
    texts_df = select_id_and_text(docs).select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        col("text").cast("binary").alias("content"),
    )
    join_key = struct("doc_id", "text_hash").alias("identity")
    with freeing_shuffles(docs.sparkSession):
        duplicates_df = _find_duplicate_ranges(texts_df, min_bytes, max_group)
    ranges_df = duplicates_df.groupBy(join_key).agg(
        sort_array(collect_set(struct("start", "end"))).alias("ranges")
    )
    joined_df = texts_df.select(join_key, "content").join(ranges_df, "identity", "left")
    return map_batches(
        joined_df.select(
            "identity.doc_id", "content", coalesce("ranges", array()).alias("ranges")
        ),
        _remove_ranges,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


class _Segments(NamedTuple):
    """Runs of windows with the same anchor, located by row index and start offset in the flattened byte buffer."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    anchor_recurs: np.ndarray


@dataclass(frozen=True)
class _AnchorStrategy:
    """Assigns an anchor to every window, given a window size, anchor size and hash base."""

    window_bytes: int
    anchor_bytes: int
    base: int = GOLDEN_RATIO_64

    def segments(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[_Segments]:
        """Yield segments for all windows that lie within a single row, in blocks sized to fit the CPU cache."""
        block_size = 2**_POSITION_BITS - self.window_bytes
        for offset in range(0, len(data) - self.window_bytes + 1, block_size):
            hashes, anchor_positions = self._anchors(
                data[offset : offset + block_size + self.window_bytes - 1]
            )
            anchors = hashes[anchor_positions]
            # Also split runs where a row's windows begin or end, and at regular intervals in periodic text.
            is_start = run_start_mask(anchors)
            is_start[:: self.window_bytes] |= self._stalls(anchors)
            split_points = (
                np.concatenate([bounds, bounds - self.window_bytes + 1]) - offset
            )
            is_start[
                split_points[(split_points >= 0) & (split_points < len(is_start))]
            ] = True
            starts = np.flatnonzero(is_start)
            window_counts = np.diff(starts, append=len(is_start))
            rows = np.searchsorted(bounds, offset + starts, "right") - 1
            within_row = offset + starts + self.window_bytes <= bounds[rows + 1]
            rows = rows[within_row]
            starts = starts[within_row]
            window_counts = window_counts[within_row]
            anchor_recurs = (
                anchor_positions[starts] != anchor_positions[starts + window_counts - 1]
            )
            yield _Segments(
                rows,
                offset + starts,
                window_counts,
                anchors[starts].view(np.int64),
                anchor_recurs,
            )

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the substring hash at each position, and the position of each window's leftmost minimum hash."""
        n_hashes = len(data) - self.anchor_bytes + 1
        hashes = PrefixHashes(data, self.base).of(
            slice(0, n_hashes), slice(self.anchor_bytes, None)
        )
        minima = (hashes << _POSITION_BITS) | np.arange(n_hashes, dtype=np.uint64)
        n_covered = 1
        n_candidates = self.window_bytes - self.anchor_bytes + 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            minima = np.minimum(minima[:-step], minima[step:])
            n_covered += step
        return hashes, minima.view(np.int64) & (2**_POSITION_BITS - 1)

    def _stalls(self, anchors: np.ndarray) -> np.ndarray:
        """Sample the anchors every ``window_bytes`` positions and flag those equal to the previous sample."""
        return ~run_start_mask(anchors[:: self.window_bytes])


def _find_duplicate_ranges(
    texts_df: DataFrame, min_bytes: int, max_group: int
) -> DataFrame:
    """Return ``[start, end)`` byte ranges whose union covers exactly the duplicate windows."""
    passages_df = texts_df.withColumn("start", lit(0).cast("long"))
    anchoring = _AnchorStrategy(min_bytes, max(min_bytes // 4, 1))
    range_dfs = []
    while True:
        segments_df = _find_shared_segments(passages_df, anchoring, max_group)
        # Salt by document so a window lands in the same group even if a retried task splits its segments differently.
        salt = pmod(xxhash64("doc_id", "text_hash"), col("parts"))
        salted_df = segments_df.withColumn("group", xxhash64("anchor", salt)).drop(
            "anchor"
        )
        compared_df = map_batches(
            salted_df.repartition("group").sortWithinPartitions("group"),
            partial(_compare_windows, window_bytes=min_bytes),
            f"{_PASSAGE_SCHEMA}, end long",
        )
        compared_df = materialize(compared_df, "compared-windows")
        range_dfs.append(compared_df.filter(isnull("content")).drop("content"))
        passages_df = compared_df.filter(isnotnull("content")).drop("end")
        if passages_df.isEmpty():
            return union_all(range_dfs)
        # Change the hash base each iteration so distinct windows do not keep colliding on the same anchor.
        anchoring = replace(anchoring, anchor_bytes=min_bytes, base=anchoring.base + 8)


def _find_shared_segments(
    passages_df: DataFrame, anchoring: _AnchorStrategy, max_group: int
) -> DataFrame:
    """Return segments whose ``anchor`` occurs more than once, with that anchor's salt bucket count in ``parts``."""
    # A collision on the owner hash is harmless: the two passages just receive each other's candidate anchors.
    passages_df = passages_df.withColumn(
        "owner", xxhash64("doc_id", "text_hash", "start")
    )
    anchors_df = map_batches(
        passages_df.select("owner", "content"),
        partial(_emit_anchors, anchoring),
        "anchor long, owner long",
    )
    anchors_df = materialize(anchors_df, "anchors")
    n_buckets = ceil(col("count") / max_group).cast("int").alias("parts")
    shared_df = materialize(
        anchors_df.groupBy("anchor")
        .count()
        .filter("count > 1")
        .select("anchor", n_buckets),
        "shared-anchors",
    )
    candidates_df = lookup_join(
        anchors_df, shared_df, ["anchor"], "inner", spread_by="owner"
    )
    candidates_df = candidates_df.groupBy("owner").agg(
        collect_set(struct("anchor", "parts")).alias("shared")
    )
    return map_batches(
        passages_df.join(materialize(candidates_df, "offered-anchors"), "owner"),
        partial(_extract_segments, anchoring),
        f"{_PASSAGE_SCHEMA}, anchor long, parts int",
    )


def _emit_anchors(
    anchoring: _AnchorStrategy, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each segment's anchor, twice if it recurs in the segment, as its windows may then duplicate each other."""
    for chunk in iter_chunks(batches, "content"):
        passage_keys = chunk["owner"].to_numpy()
        for segments in anchoring.segments(*flatten_to_bytes(chunk["content"])):
            repeat_counts = 1 + segments.anchor_recurs
            yield np.repeat(segments.anchors, repeat_counts), np.repeat(
                passage_keys[segments.rows], repeat_counts
            )


def _extract_segments(
    anchoring: _AnchorStrategy, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "content"):
        data, bounds = flatten_to_bytes(chunk["content"])
        candidates = chunk["shared"].flatten()
        shared_anchors, first_idx = np.unique(
            candidates.field("anchor").to_numpy(), return_index=True
        )
        n_buckets = candidates.field("parts").to_numpy()[first_idx]
        for segments in anchoring.segments(data, bounds):
            anchor_idx = np.searchsorted(shared_anchors, segments.anchors)
            is_shared = shared_anchors.take(anchor_idx, mode="clip") == segments.anchors
            rows, starts, window_counts, anchors, _ = (
                column[is_shared] for column in segments
            )
            content = _slices(
                data, starts, starts + window_counts + anchoring.window_bytes - 1
            )
            yield *_get_source_positions(
                chunk, rows, starts - bounds[rows]
            ), content, anchors, n_buckets[anchor_idx[is_shared]]


def _compare_windows(
    batches: Iterator[pa.RecordBatch], window_bytes: int
) -> Iterator[Columns]:
    """Yield duplicate ranges (null content) and, for salted anchors, runs of representative windows (with content)."""
    for batch in rebatch_by_key(batches, "group"):
        # Identical segments are duplicates in full, so each distinct segment is sorted only once.
        encoded = pc.dictionary_encode(batch["content"])
        row_to_segment = encoded.indices.to_numpy()
        _, first_rows, segment_counts = np.unique(
            row_to_segment, return_index=True, return_counts=True
        )
        data, bounds = flatten_to_bytes(encoded.dictionary)
        groups = np.cumsum(run_start_mask(batch["group"].to_numpy()[first_rows])) - 1
        window_counts = np.diff(bounds) - window_bytes + 1
        starts = concat_ranges(bounds[:-1], window_counts)
        window_to_segment = np.repeat(np.arange(len(window_counts)), window_counts)

        is_salted = batch["parts"].to_numpy()[first_rows] > 1
        skip_sort = (
            (segment_counts > 1) & (np.bincount(groups)[groups] == 1) & ~is_salted
        )
        candidates = np.flatnonzero(~skip_sort[window_to_segment])
        order, equals_prev = sort_suffixes(
            data,
            starts[candidates],
            groups[window_to_segment[candidates]],
            window_bytes,
        )
        is_duplicate = (segment_counts > 1)[window_to_segment]
        is_duplicate[candidates[order[equals_prev | np.roll(equals_prev, -1)]]] = True
        is_representative = is_salted[window_to_segment]
        is_representative[candidates[order[equals_prev]]] = False

        segment_ids, run_starts, run_ends = _runs(
            window_to_segment[is_duplicate], starts[is_duplicate], window_bytes
        )
        runs_per_row = np.bincount(segment_ids, minlength=len(window_counts))[
            row_to_segment
        ]
        run_idx = concat_ranges(
            np.searchsorted(segment_ids, row_to_segment), runs_per_row
        )
        rows = np.repeat(np.arange(len(batch)), runs_per_row)
        *key_cols, offsets = _get_source_positions(
            batch, rows, (run_starts - bounds[segment_ids])[run_idx]
        )
        yield *key_cols, offsets, pa.nulls(len(rows)), offsets + (
            run_ends - run_starts
        )[run_idx]

        segment_ids, run_starts, run_ends = _runs(
            window_to_segment[is_representative],
            starts[is_representative],
            window_bytes,
        )
        source_positions = _get_source_positions(
            batch, first_rows[segment_ids], run_starts - bounds[segment_ids]
        )
        yield *source_positions, _slices(data, run_starts, run_ends), pa.nulls(
            len(segment_ids)
        )


def _runs(
    segment_ids: np.ndarray, starts: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment id, start offset and end offset of each run of consecutive windows."""
    first_idx = np.flatnonzero(
        run_start_mask(segment_ids, starts - np.arange(len(starts)))
    )
    return (
        segment_ids[first_idx],
        starts[first_idx],
        starts[first_idx] + np.diff(first_idx, append=len(starts)) + window_bytes - 1,
    )


def _get_source_positions(
    passages: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Map passage-relative offsets to their ``doc_id``, ``text_hash`` and offset in the source document."""
    positions = passages["start"].to_numpy()[rows] + offsets
    return passages["doc_id"].take(rows), passages["text_hash"].take(rows), positions


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    view = memoryview(data)
    return [
        view[start:end].tobytes()
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge each document's sorted ranges where they overlap or are adjacent, and keep the bytes outside them."""
    for chunk in iter_chunks(batches, "content"):
        data, bounds = flatten_to_bytes(chunk["content"])
        ranges = chunk["ranges"].flatten()
        rows = np.repeat(
            np.arange(len(chunk)), chunk["ranges"].value_lengths().to_numpy()
        )
        starts = bounds[rows] + ranges.field("start").to_numpy()
        max_ends = np.maximum.accumulate(bounds[rows] + ranges.field("end").to_numpy())
        is_start = run_start_mask(rows) | (starts > np.roll(max_ends, 1))
        rows = rows[is_start]
        starts = starts[is_start]
        ends = max_ends[np.roll(is_start, -1)]

        list_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
        merged = pa.StructArray.from_arrays(
            [starts - bounds[rows], ends - bounds[rows]], ["start", "end"]
        )
        kept_bytes = b"".join(
            _slices(data, np.append(0, ends), np.append(starts, len(data)))
        )
        kept_bounds = bounds - np.append(0, np.cumsum(ends - starts))[list_offsets]
        kept = _slices(
            np.frombuffer(kept_bytes, np.uint8), kept_bounds[:-1], kept_bounds[1:]
        )
        yield chunk["doc_id"], np.diff(bounds), pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), merged
        ), kept
