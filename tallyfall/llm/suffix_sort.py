"""Sort suffixes with mergesort, comparing them by hash instead of byte by byte.

The longest common prefix (LCP) of two suffixes is the longest prefix on which their polynomial hashes match. Binary
search finds it in logarithmic time, and the next byte determines the order. A hash collision could give a wrong
LCP, so the final order is verified against the bytes and recomputed without hashes if it is incorrect.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyfall.llm.batches import concat_ranges, run_start_mask
from tallyfall.llm.hashing import GOLDEN_RATIO_64, PrefixHashes

# Returns the LCP length in bytes for each pair of suffixes, capped at the sort depth.
LcpFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

_VERIFY_BATCH_SIZE = 2**14


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    depth: int,
    base: int = GOLDEN_RATIO_64,
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort suffixes of ``data`` by group, then by their first ``depth`` bytes.

    Each suffix must have at least ``depth`` bytes, and groups are numbered from 0. Returns the suffix array as
    indices into ``starts``, and a mask of entries whose group and first ``depth`` bytes equal the previous entry's.
    """
    # Bucket by group and leading bytes first, so the mergesort only compares suffixes with the same prefix.
    keys = groups.astype(np.uint64)
    for offset in range(
        min(depth, (64 - int(groups.max(initial=0)).bit_length()) // 8)
    ):
        keys = (keys << 8) | data[starts + offset]
    bucket_order = np.argsort(keys, kind="stable")
    is_bucket_start = run_start_mask(keys[bucket_order])
    non_first_idx = np.flatnonzero(~is_bucket_start)

    exact_lcp_fn = partial(_lcp_by_bytes, data, depth)
    for lcp_fn in (
        partial(_lcp_by_hashes, PrefixHashes(data, base), depth),
        exact_lcp_fn,
    ):
        order = bucket_order[
            _mergesort(
                starts[bucket_order],
                is_bucket_start,
                partial(_suffix_precedes, data, depth, lcp_fn),
            )
        ]
        prev_starts = starts[order[non_first_idx - 1]]
        curr_starts = starts[order[non_first_idx]]
        lcp = exact_lcp_fn(prev_starts, curr_starts)
        if not _is_less_after_prefix(data, depth, lcp, curr_starts, prev_starts).any():
            break
    equals_prev = np.zeros(len(starts), bool)
    equals_prev[non_first_idx] = lcp == depth
    return order, equals_prev


def _mergesort(
    suffixes: np.ndarray,
    is_bucket_start: np.ndarray,
    precedes: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the stable sort order within each bucket, using a bottom-up mergesort vectorized over each pass."""
    order = np.arange(len(suffixes))
    bucket_starts = np.flatnonzero(is_bucket_start)
    bucket_sizes = np.diff(bucket_starts, append=len(suffixes))
    width = 1
    while (is_unsorted := bucket_sizes > width).any():
        bucket_starts = bucket_starts[is_unsorted]
        bucket_sizes = bucket_sizes[is_unsorted]
        n_merges = (bucket_sizes + width - 1) // (2 * width)
        mids = np.repeat(bucket_starts + width, n_merges) + 2 * width * concat_ranges(
            np.zeros_like(n_merges), n_merges
        )
        ends = np.minimum(
            mids + width, np.repeat(bucket_starts + bucket_sizes, n_merges)
        )
        # Skip the merge when two runs are already in order at their boundary, as runs of equal suffixes are.
        needs_merge = precedes(suffixes[order[mids]], suffixes[order[mids - 1]])
        mids, ends = mids[needs_merge], ends[needs_merge]

        # Each left-run entry shifts right by the number of right-run entries that precede it.
        left = concat_ranges(mids - width, np.full(len(mids), width))
        low = np.repeat(mids, width)
        high = np.repeat(ends, width)
        search_keys = suffixes[order[left]]
        active_idx = np.arange(len(left))
        while len(active_idx):
            probe = (low[active_idx] + high[active_idx]) // 2
            is_less = precedes(suffixes[order[probe]], search_keys[active_idx])
            low[active_idx[is_less]], high[active_idx[~is_less]] = (
                probe[is_less] + 1,
                probe[~is_less],
            )
            active_idx = active_idx[low[active_idx] < high[active_idx]]
        # The running maximum keeps the result a permutation even if a hash collision made comparisons inconsistent.
        targets = left + np.maximum.accumulate(low) - np.repeat(mids, width)

        right = concat_ranges(mids, ends - mids)
        is_free = np.zeros(len(order), bool)
        is_free[left] = is_free[right] = True
        is_free[targets] = False
        order[targets], order[is_free] = order[left], order[right]
        width *= 2
    return order


def _suffix_precedes(
    data: np.ndarray,
    depth: int,
    extensions: LcpFunction,
    one: np.ndarray,
    other: np.ndarray,
) -> np.ndarray:
    return _is_less_after_prefix(data, depth, extensions(one, other), one, other)


def _is_less_after_prefix(
    data: np.ndarray, depth: int, lcp: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    offset = np.minimum(lcp, depth - 1)
    return data[one + offset] < data[other + offset]


def _lcp_by_hashes(
    hashes: PrefixHashes, depth: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    # Scale each side by the other's power of the base so that hashes at different offsets are comparable.
    sums = hashes.sums
    scale_one = hashes.powers[other]
    scale_other = hashes.powers[one]
    start_diff = sums[one] * scale_one - sums[other] * scale_other
    lcp = np.zeros(len(one), np.int64)
    remaining = depth
    while remaining:
        step = (remaining + 1) // 2
        probe = lcp + step
        lcp += step * (
            sums[one + probe] * scale_one - sums[other + probe] * scale_other
            == start_diff
        )
        remaining -= step
    return lcp


def _lcp_by_bytes(
    data: np.ndarray, depth: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    lcp = np.empty(len(one), np.int64)
    for start in range(0, len(one), _VERIFY_BATCH_SIZE):
        batch = slice(start, start + _VERIFY_BATCH_SIZE)
        windows = sliding_window_view(data, depth)
        is_mismatch = windows[one[batch]] != windows[other[batch]]
        first_mismatch = is_mismatch.argmax(axis=1)
        lcp[batch] = np.where(
            (first_mismatch > 0) | is_mismatch[:, 0], first_mismatch, depth
        )
    return lcp
