"""Count byte-pair encoding (BPE) tokens without materializing them."""

import re
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyfall.llm.batches import Columns, with_computed_columns
from tallyfall.llm.piece_model import SPACE_MARKER, PieceModel, PieceType, read_model
from tallyfall.llm.word_cache import LOOKUP_BYTES, WordCache, to_python_strings

_SPACES_PATTERN = re.compile(" +")


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, counting tokens with a SentencePiece BPE model.

    BOS and EOS tokens are not counted, and special-token strings are treated as plain text. Null or empty
    texts have no tokens, and long texts are not truncated. Rows are counted within their partition, without
    deduplication, so there is no shuffle. Existing columns with either name are overwritten.
    """
    model_bytes = read_model(model_path)
    _validate_bpe_model(PieceModel(model_bytes))
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        BpeTokenCounter(model_bytes)
    )

    def count_batch(texts: pa.Array) -> Columns:
        return pc.binary_length(texts), broadcast_counter.value.count(texts)

    return with_computed_columns(
        docs, count_batch, "n_bytes long, n_tokens long", chunk_bytes=LOOKUP_BYTES
    )


def count_merges(symbols: str, ranks: dict[str, int]) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair first and the leftmost on ties.

    Symbols form a linked list indexed by the position of their first character. The heap holds
    ``(rank, start, end)`` for adjacent pairs; an entry is stale once either symbol has merged with another.
    """
    size, get_rank = len(symbols), ranks.get
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size - 1))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(symbols[i : i + 2]))
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, left, end = heappop(heap)
        right = next_pos[left]
        if right >= end or next_pos[right] != end:
            continue
        n_merges += 1
        next_pos[left], next_pos[right] = end, size
        if left and (rank := get_rank(symbols[prev_pos[left] : end])):
            heappush(heap, (rank, prev_pos[left], end))
        if end < size:
            prev_pos[end] = left
            if rank := get_rank(symbols[left : next_pos[end]]):
                heappush(heap, (rank, left, next_pos[end]))
    return n_merges


class BpeTokenCounter:
    """Count tokens as initial symbols minus merges. Serialized as raw model bytes and parsed lazily on first use."""

    def __init__(self, content: bytes) -> None:
        self._content = content

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words = self._model.words(texts)
        counts = self._counts.look_up(words.flatten()).to_numpy()
        return np.add.reduceat(counts, words.offsets.to_numpy()[:-1], dtype=np.int64)

    @cached_property
    def _model(self) -> PieceModel:
        return PieceModel(self._content)

    @cached_property
    def _counts(self) -> WordCache:
        return WordCache(self._count_words)

    @cached_property
    def _ranks(self) -> dict[str, int]:
        """Dense rank of each piece by descending score, starting at 1."""
        scores = self._model.scores
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True), 1)
        }
        return {piece: rank_by_score[score] for piece, score in scores.items()}

    @cached_property
    def _alphabet(self) -> frozenset[str]:
        return frozenset(piece for piece in self._ranks if len(piece) == 1)

    def _count_words(self, uncached_words: pa.Array) -> pa.Array:
        words = to_python_strings(uncached_words)
        if self._model.normaliser.remove_extra_whitespaces:
            words = [
                _SPACES_PATTERN.sub(" ", word).lstrip(" ").rstrip(" " + SPACE_MARKER)
                for word in words
            ]
        prefix = SPACE_MARKER if self._model.normaliser.add_dummy_prefix else ""
        escaped_words = [
            word and prefix + word.replace(" ", SPACE_MARKER) for word in words
        ]
        counts = [
            self._initial_symbols(symbols) - count_merges(symbols, self._ranks)
            for symbols in escaped_words
        ]
        return pa.array(counts, pa.int32())

    def _initial_symbols(self, symbols: str) -> int:
        """Count symbols before merging: one per in-vocabulary character, otherwise one per UTF-8 byte."""
        if self._alphabet.issuperset(symbols):
            return len(symbols)
        return sum(
            1 if symbol in self._alphabet else len(symbol.encode())
            for symbol in symbols
        )


def _validate_bpe_model(model: PieceModel) -> None:
    if not (model.merges_pairs and model.trainer.byte_fallback):
        raise ValueError("Counting merges needs a byte-pair model with byte fallback")
    has_unsupported_pieces = any(
        piece.type in (PieceType.USER_DEFINED, PieceType.UNUSED)
        for piece in model.pieces
    )
    if has_unsupported_pieces or model.normaliser.precompiled_charsmap:
        raise ValueError(
            "Counting merges supports neither character maps nor user-defined or unused pieces"
        )
