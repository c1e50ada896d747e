"""Constant-time polynomial hashing of arbitrary substrings of a byte array."""

from functools import lru_cache

import numpy as np
import pyarrow as pa

# SplitMix64 constants (all odd): the increment and the two finaliser multipliers.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_MODULUS = 2**64
_POWER_CACHE_SIZE = 2**21
_SPAN_BATCH_SIZE = 2**13


class PrefixHashes:
    """Prefix sums of ``byte * base ** position``, modulo 2**64."""

    def __init__(self, data: np.ndarray, base: int = GOLDEN_RATIO_64) -> None:
        self.base = base
        self.powers = _get_powers(base, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return position-independent hashes of the given substrings. The base must be odd."""
        inverse_powers = _get_powers(pow(self.base, -1, _MODULUS), len(self.sums))
        return mix64((self.sums[ends] - self.sums[starts]) * inverse_powers[starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash substrings sorted by offset, in batches because prefix hashes use far more memory than the input."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        offset = starts[batch_start]
        hashes[batch] = PrefixHashes(data[offset : ends[batch][-1]]).of(
            starts[batch] - offset, ends[batch] - offset
        )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values in place, so each output bit depends on all input bits."""
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, from zero to the total length."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _get_powers(base: int, count: int) -> np.ndarray:
    return (
        _get_cached_powers(base)[:count]
        if count <= _POWER_CACHE_SIZE
        else _compute_powers(base, count)
    )


@lru_cache(maxsize=4)
def _get_cached_powers(base: int) -> np.ndarray:
    return _compute_powers(base, _POWER_CACHE_SIZE)


def _compute_powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)
