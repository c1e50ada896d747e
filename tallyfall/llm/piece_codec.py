"""SentencePiece encoding and decoding with the ``tokenizers`` library as the backend."""

from functools import cached_property
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from tallyfall.llm.batches import Columns, with_computed_columns, distribute_package
from tallyfall.llm.piece_model import SPACE_MARKER, PieceModel, PieceType, read_model
from tallyfall.llm.word_cache import (
    LOOKUP_BYTES,
    WordCache,
    to_python_strings,
    concat_token_ids,
    limit_tokenizer_threads,
)

_DECODE_BATCH_SIZE = 256
_REPLACEMENT_CHAR = "\ufffd"


def encode_pieces(docs: DataFrame, model_path: str, *, threads: int = 2) -> DataFrame:
    """Tokenize ``text``, adding ``ids``, ``n_tokens`` and two validation columns.

    ``parity`` is true if the backend matched the ``sentencepiece`` library on every word; on a mismatch, the
    ``sentencepiece`` ids are used. ``round_trip`` is true if the ids decode back to the text, which holds
    unless the model normalises it or the text contains the model's space marker. No BOS or EOS token is
    added, and special token strings are treated as plain text. Null or empty text has no ids, long text
    is never truncated, and duplicate rows are preserved. Existing columns with the same names are overwritten.

    Each task encodes and decodes its batches on ``threads`` threads, unless its host sets ``RAYON_NUM_THREADS``.
    """
    codec = docs.sparkSession.sparkContext.broadcast(
        PieceCodec(read_model(model_path), threads)
    )

    def encode_batch(texts: pa.Array) -> Columns:
        ids, parity = codec.value.encode(texts)
        return (
            ids,
            ids.value_lengths(),
            parity,
            pc.equal(codec.value.decode(ids), texts),
        )

    output_schema = "ids array<int>, n_tokens long, parity boolean, round_trip boolean"
    return with_computed_columns(
        docs, encode_batch, output_schema, chunk_bytes=LOOKUP_BYTES
    )


def decode_pieces(
    encoded_docs: DataFrame, model_path: str, *, threads: int = 2
) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    Control tokens, nulls and out-of-vocabulary ids are skipped, and a null list decodes to an empty string.
    If a list was truncated mid-character, each remaining byte of that character becomes U+FFFD.
    """
    codec = encoded_docs.sparkSession.sparkContext.broadcast(
        PieceCodec(read_model(model_path), threads)
    )

    @arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids)

    distribute_package(encoded_docs.sparkSession)
    non_negative_ids = coalesce(
        F.filter("ids", lambda token_id: token_id >= 0), array()
    )
    return encoded_docs.withColumn("text", decode_batch(non_negative_ids))


def rebuild_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer with the model's normaliser, space marker, scores and byte fallback."""
    tokenizer = Tokenizer(
        _build_bpe_model(model) if model.merges_pairs else _build_unigram_model(model)
    )
    steps = []
    if model.normaliser.precompiled_charsmap:
        steps.append(normalizers.Precompiled(model.normaliser.precompiled_charsmap))
    if model.normaliser.remove_extra_whitespaces:
        steps.append(normalizers.Replace(Regex(" {2,}"), " "))
        steps.append(normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""))
    if model.normaliser.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    tokenizer.normalizer = normalizers.Sequence(
        [*steps, normalizers.Replace(" ", SPACE_MARKER)]
    )
    tokenizer.decoder = decoders.Sequence(
        [
            decoders.ByteFallback(),
            decoders.Fuse(),
            decoders.Strip(SPACE_MARKER, left=int(model.normaliser.add_dummy_prefix)),
            decoders.Replace(SPACE_MARKER, " "),
        ]
    )
    return tokenizer


class PieceCodec:
    """A batch encoder and decoder, serialised as the raw model bytes and initialised lazily on each worker."""

    def __init__(self, content: bytes, threads: int = 2) -> None:
        self._content, self._threads = content, threads

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's token ids and whether the backend matched the ``sentencepiece`` library on them."""
        words = self._model.words(texts)
        ids, word_parity = self._ids.look_up(words.flatten()).flatten()
        parity = np.logical_and.reduceat(
            word_parity.to_numpy(zero_copy_only=False), words.offsets.to_numpy()[:-1]
        )
        return concat_token_ids(words, ids), parity

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        texts = []
        for start in range(0, len(ids), _DECODE_BATCH_SIZE):
            batch = ids[start : start + _DECODE_BATCH_SIZE]
            id_lists = [row.tolist() for row in batch.to_numpy(zero_copy_only=False)]
            if self._control_ids.intersection(batch.flatten().unique().to_pylist()):
                id_lists = [
                    [token_id for token_id in row if token_id not in self._control_ids]
                    for row in id_lists
                ]
            decoded = zip(
                id_lists,
                self._tokenizer.decode_batch(id_lists, skip_special_tokens=False),
                strict=True,
            )
            texts += (
                self._decode_broken(row) if _REPLACEMENT_CHAR in text else text
                for row, text in decoded
            )
        return pa.array(texts, pa.string())

    def _decode_broken(self, ids: list[int]) -> str:
        """Fall back to ``sentencepiece``, since one invalid byte makes the backend replace a whole run of byte tokens."""
        vocab_size = self._library.get_piece_size()
        return self._library.decode(
            [token_id for token_id in ids if token_id < vocab_size]
        )

    @cached_property
    def _model(self) -> PieceModel:
        return PieceModel(self._content)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        limit_tokenizer_threads(self._threads)
        return rebuild_tokenizer(self._model)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _control_ids(self) -> frozenset[int]:
        return frozenset(
            token_id
            for token_id, piece in enumerate(self._model.pieces)
            if piece.type == PieceType.CONTROL
        )

    @cached_property
    def _ids(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, uncached_words: pa.Array) -> pa.StructArray:
        words = to_python_strings(uncached_words)
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]
        reference_ids = self._library.encode(words, num_threads=1)
        word_parity = np.fromiter(map(eq, ids, reference_ids), bool)
        for i in np.flatnonzero(~word_parity):
            ids[i] = reference_ids[i]
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.list_(pa.int32())), word_parity], ["ids", "agreed"]
        )


def _get_piece_strings(model: PieceModel) -> list[str]:
    """Return pieces in id order. Control and unused pieces get a leading space so normalised text never matches them."""
    tokens = []
    for piece in model.pieces:
        if piece.type == PieceType.UNKNOWN:
            tokens.append(model.trainer.unk_surface)
        else:
            tokens.append(
                " " + piece.piece
                if piece.type in (PieceType.CONTROL, PieceType.UNUSED)
                else piece.piece
            )
    return tokens


def _build_unigram_model(model: PieceModel) -> models.Unigram:
    vocab = [
        (token, piece.score)
        for token, piece in zip(_get_piece_strings(model), model.pieces, strict=True)
    ]
    return models.Unigram(
        vocab, unk_id=model.trainer.unk_id, byte_fallback=model.trainer.byte_fallback
    )


def _build_bpe_model(model: PieceModel) -> models.BPE:
    """Build a BPE model with a merge for every split of a piece into two others, ranked by the piece's score.

    SentencePiece breaks ties from the left. Sorting the longer left part first reproduces this.
    """
    scores = model.scores
    splits = ((piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece)))
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
    return models.BPE(
        {token: token_id for token_id, token in enumerate(_get_piece_strings(model))},
        merges,
        unk_token=model.trainer.unk_surface,
        fuse_unk=True,
        byte_fallback=model.trainer.byte_fallback,
    )
