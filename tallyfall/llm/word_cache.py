"""Cache per-word results to avoid recomputing them for repeated words."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each lookup scans the whole cache, so texts should be batched into chunks of about this size.
LOOKUP_BYTES = 6 * 2**20

_COMPUTE_BATCH_SIZE = 4096


class WordCache:
    """Word-to-value cache backed by two Arrow arrays. Above ``max_bytes``, words not in the last lookup are evicted."""

    def __init__(
        self, compute: Callable[[pa.StringArray], pa.Array], max_bytes: int = 48 * 2**20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._values = compute(pa.array([], pa.string()))

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing only the distinct cache misses."""
        dict_encoded = words.cast(pa.binary()).dictionary_encode()
        dict_indices = pc.index_in(self._words, value_set=dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        ).to_numpy()

        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[start : start + _COMPUTE_BATCH_SIZE]
            for start in range(0, len(misses), _COMPUTE_BATCH_SIZE)
        )
        computed = (self._compute(batch.cast(pa.string())) for batch in batches)
        self._words, self._values = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._values, *computed])

        values = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._words, self._values = dict_encoded.dictionary, values
        # The cache arrays were just reallocated, and the allocator would otherwise retain the old buffers.
        pa.default_memory_pool().release_unused()
        return values.take(dict_encoded.indices)


def to_python_strings(words: pa.Array) -> list[str]:
    """Convert Arrow strings to a Python list. Going through NumPy is several times faster than ``to_pylist``."""
    return words.to_numpy(zero_copy_only=False).tolist()


def concat_token_ids(words: pa.ListArray, ids_per_word: pa.ListArray) -> pa.ListArray:
    """Concatenate per-word token ids into one list per text."""
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(words.offsets), ids_per_word.values
    )


def limit_tokenizer_threads(n_threads: int) -> None:
    """Prevent ``tokenizers`` from using all host cores in every task. Its thread pool is sized once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(n_threads > 1).lower()
    if n_threads > 1:
        os.environ.setdefault("RAYON_NUM_THREADS", str(n_threads))
