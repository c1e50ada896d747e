"""Detect near-duplicate documents with SimHash and an inverted index of fingerprint bytes.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their 8 byte positions.
The index maps each position and byte value to a posting list of fingerprints. Within a list, pairs with at least
that many matching bytes become candidates, which are then verified by their exact Hamming distance.

The k-th matching byte (zero-based) of such a pair is at position ``d + k`` or earlier. So only the first ``d + 1``
positions need indexing, and an oversized list can be split on the next matching byte without missing a pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyfall.functions.frames import union_all
from tallyfall.functions.joins import lookup_join
from tallyfall.llm.batches import (
    Columns,
    with_computed_columns,
    select_id_and_text,
    map_batches,
    rebatch_by_key,
    sanitised_text,
)
from tallyfall.llm.components import find_component_roots, union_sets
from tallyfall.llm.text_signals import iter_word_ngrams
from tallyfall.sources.scratch import materialize

_SEED = 42
_FINGERPRINT_BYTES = 8
_HASH_BATCH_SIZE = 2**16


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_list: int = 2048,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns each row's ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``leads``, which flags
    the group's representative. Other columns are dropped, and empty input gives empty output.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the minimum id in
    the component. Long texts are hashed in full. Texts without words, including nulls, have fingerprint zero and
    are matched like any other. Rows with the same id are fingerprinted independently, with ``text_hash`` as the
    tiebreaker for the representative. A row with a null id can connect other rows, but is the representative only
    if every id in its group is null. ``max_list`` bounds the work per task and does not affect the result.
    """
    fingerprints_df = with_fingerprints(select_id_and_text(docs), shingle_words)
    hashes_df = materialize(
        fingerprints_df.select(
            "doc_id", xxhash64("text").alias("text_hash"), "fingerprint"
        ),
        "simhash",
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct_df = materialize(
        hashes_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "fingerprints",
    )
    roots_df = find_component_roots(
        link_similar_fingerprints(
            distinct_df.select("fingerprint"), max_distance, max_list
        )
    )
    components_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components_df = materialize(
        components_df.withColumn("root", coalesce("root", "fingerprint")), "rooted"
    )
    representatives_df = components_df.groupBy("root").agg(
        F.min("first").alias("leader")
    )
    lookup_df = lookup_join(
        components_df, representatives_df, ["root"], spread_by="fingerprint"
    ).select("fingerprint", "leader")
    return lookup_join(
        hashes_df, lookup_df, ["fingerprint"], spread_by="doc_id"
    ).select(
        *hashes_df.columns,
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each near-duplicate group's representative row unchanged, and only once even if it has exact copies."""
    groups_df = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    # Plain non-null join keys let the window reuse the join's partitioning, so texts are shuffled only once.
    id_cols = {
        "has_id": isnotnull("doc_id"),
        "id": coalesce(col("doc_id").cast("long"), lit(0)),
    }
    join_keys = [*id_cols, "text_hash"]
    representatives_df = (
        groups_df.filter("leads").withColumns(id_cols).select(*join_keys).distinct()
    )
    keyed_df = docs.select(
        "doc_id",
        xxhash64(sanitised_text()).alias("text_hash"),
        struct("*").alias("row"),
    )
    keyed_df = keyed_df.withColumns(id_cols).join(
        representatives_df.hint("shuffle_hash"), join_keys
    )
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy("id"))
    return keyed_df.withColumn("copy", row_number).filter("copy = 1").select("row.*")


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a ``fingerprint`` column with each text's SimHash as a signed 64-bit integer."""

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return with_computed_columns(docs, compute_fingerprints, "fingerprint long")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes, counting duplicates.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``shingle_words`` words
    is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = max(1, min(shingle_words, len(words)))
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, iter_word_ngrams(words, shingle_size)),
        repeat(_SEED),
    )
    n_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, n_shingles, _HASH_BATCH_SIZE):
        hash_batch = np.fromiter(islice(hashes, _HASH_BATCH_SIZE), np.uint64)
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def link_similar_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, max_list: int
) -> DataFrame:
    """Return ``(node, other)`` edges between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"Close fingerprints only share a byte for distances from 0 to {_FINGERPRINT_BYTES - 1}"
        )
    postings_df = (
        _build_posting_lists(fingerprints_df, max_distance, max_list)
        .repartition("list")
        .sortWithinPartitions("list")
    )
    return map_batches(
        postings_df,
        partial(_find_spanning_edges, max_distance=max_distance),
        "node long, other long",
    )


def _build_posting_lists(
    fingerprints_df: DataFrame, max_distance: int, max_list: int
) -> DataFrame:
    """Build bounded posting lists as ``(list, fingerprint)`` rows. Every near-duplicate pair shares a list."""
    key_cols = ["mask", "bytes"]
    pending_df = fingerprints_df.withColumns(
        {"mask": lit(0).cast("long"), "position": lit(-1)}
    )
    bounded_dfs = []
    for n_shared in range(_FINGERPRINT_BYTES - max_distance):
        postings_df = (
            pending_df.drop("length")
            .withColumn(
                "position",
                explode(sequence(col("position") + 1, lit(max_distance + n_shared))),
            )
            .withColumn("mask", expr("mask | shiftleft(255L, 8 * position)"))
            .withColumn("bytes", expr("fingerprint & mask"))
        )
        lengths_df = postings_df.groupBy(*key_cols).agg(count("*").alias("length"))
        oversized_df = materialize(
            lengths_df.filter(col("length") > max_list), "long-lists"
        )
        if oversized_df.isEmpty():
            return union_all(
                [
                    *bounded_dfs,
                    postings_df.select(
                        xxhash64(*key_cols).alias("list"), "fingerprint"
                    ),
                ]
            )
        postings_df = materialize(
            lookup_join(postings_df, oversized_df, key_cols, spread_by="fingerprint"),
            "postings",
        )
        bounded_dfs.append(
            postings_df.filter(isnull("length")).select(
                xxhash64(*key_cols).alias("list"), "fingerprint"
            )
        )
        pending_df = postings_df.filter(isnotnull("length"))

    # No further byte is guaranteed to match, so split the remaining lists into blocks and emit a list per block pair.
    n_blocks = ceil(col("length") / max_list)
    block_pairs_df = pending_df.withColumn(
        "own", pmod(xxhash64("fingerprint"), n_blocks)
    )
    block_pairs_df = block_pairs_df.withColumn(
        "partner", explode(sequence(lit(0), n_blocks - 1))
    )
    block_pair_id = xxhash64(
        *key_cols, least("own", "partner"), greatest("own", "partner")
    )
    return union_all(
        [
            *bounded_dfs,
            block_pairs_df.select(block_pair_id.alias("list"), "fingerprint"),
        ]
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    """Find and verify candidate pairs in each posting list, yielding at most one edge per fingerprint per batch."""
    for batch in rebatch_by_key(batches, "list"):
        list_ids = batch["list"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, node_idx = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        n_remaining = (
            np.searchsorted(list_ids, list_ids, "right") - np.arange(len(list_ids)) - 1
        )
        order = np.argsort(n_remaining, kind="stable")
        starts = np.searchsorted(
            n_remaining[order], np.arange(1, n_remaining.max() + 1)
        )
        for offset, start in enumerate(starts, 1):
            left_idx = order[start:]
            diff_bits = (fingerprints[left_idx] ^ fingerprints[left_idx + offset]).view(
                np.uint64
            )
            shared_bytes = np.bitwise_count(
                (diff_bits.view(np.uint8) == 0).view(np.uint64)
            )
            candidates = np.flatnonzero(
                shared_bytes >= _FINGERPRINT_BYTES - max_distance
            )
            match_idx = left_idx[
                candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
            ]
            union_sets(roots, node_idx[match_idx], node_idx[match_idx + offset])
        non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
        yield nodes[non_root_idx], nodes[roots[non_root_idx]]
