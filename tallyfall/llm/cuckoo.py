"""A vectorised cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from typing import Self

import numpy as np

from tallyfall.llm.hashing import mix64

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500
_FINGERPRINT_DTYPE = np.dtype("<u2")


class CuckooFilter:
    """An approximate set of 64-bit hashes that supports deletion.

    There are no false negatives, and the false positive rate is about 1 in 8,000. Each member is stored as a
    16-bit fingerprint in one of two buckets. Either bucket can be derived from the other and the fingerprint.
    """

    def __init__(self, content: bytes) -> None:
        self._buckets = (
            np.frombuffer(content, _FINGERPRINT_DTYPE)
            .reshape(-1, _SLOTS_PER_BUCKET)
            .copy()
        )

    @classmethod
    def of(cls, hashes: np.ndarray) -> Self:
        """Build a filter from distinct hashes, with capacity for roughly twice as many."""
        num_buckets = 1 << (2 * len(hashes) // _SLOTS_PER_BUCKET).bit_length()
        while not (
            cuckoo_filter := cls(
                bytes(num_buckets * _SLOTS_PER_BUCKET * _FINGERPRINT_DTYPE.itemsize)
            )
        ).insert(hashes):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialise the filter to bytes that the constructor accepts."""
        return self._buckets.tobytes()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that may be in the filter."""
        fingerprints, buckets = self._places(hashes)
        candidates = np.hstack(
            [self._buckets[buckets], self._buckets[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert new hashes. Return False on overflow, in which case the filter has lost members and must be rebuilt."""
        fingerprints, buckets = self._places(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket. If the bucket is full, evict an entry and retry it in its alternate bucket.
            target_buckets, selected = np.unique(buckets, return_index=True)
            is_free = self._buckets[target_buckets] == 0
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(target_buckets)),
            )
            self._buckets[target_buckets, slots], fingerprints[selected] = (
                fingerprints[selected],
                self._buckets[target_buckets, slots],
            )
            is_pending = fingerprints != 0
            fingerprints, buckets = (
                fingerprints[is_pending],
                self._other(buckets, fingerprints)[is_pending],
            )
        return not len(fingerprints)

    def delete(self, hashes: np.ndarray) -> None:
        """Delete members. Passing a non-member could remove a member with the same fingerprint."""
        fingerprints, buckets = self._places(hashes)
        for fingerprint, *bucket_pair in zip(
            fingerprints, buckets, self._other(buckets, fingerprints), strict=True
        ):
            pair_idx, slot = np.argwhere(self._buckets[bucket_pair] == fingerprint)[0]
            self._buckets[bucket_pair[pair_idx], slot] = 0

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-zero fingerprint and primary bucket index of each hash."""
        hashes = hashes.astype(np.uint64)
        return np.maximum(hashes >> 48, 1).astype(_FINGERPRINT_DTYPE), (
            hashes % len(self._buckets)
        ).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix64(fingerprints.astype(np.uint64)) % len(self._buckets)
        ).astype(np.int64)
