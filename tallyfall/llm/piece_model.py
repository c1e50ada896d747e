"""SentencePiece model parsing, normalisation settings and pre-tokenization."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyfall.llm.hashing import flatten_to_bytes

# The character that represents a space inside pieces.
SPACE_MARKER = "▁"

PieceType = ModelProto.SentencePiece

_INVALID_UTF8_BYTE = b"\xff"


def read_model(path: str) -> bytes:
    """Read a model file from the driver's local filesystem."""
    return Path(path).read_bytes()


class PieceModel:
    """A parsed SentencePiece model: its pieces in id order, and its trainer and normaliser settings."""

    def __init__(self, content: bytes) -> None:
        proto = ModelProto.FromString(content)
        self.pieces = proto.pieces
        self.trainer = proto.trainer_spec
        self.normaliser = proto.normalizer_spec
        if self.trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
            raise ValueError("Only byte-pair and unigram models are supported")
        if (
            self.trainer.treat_whitespace_as_suffix
            or not self.normaliser.escape_whitespaces
        ):
            raise ValueError(
                "Only models that mark spaces at the start of a piece are supported"
            )
        self.merges_pairs = self.trainer.model_type == TrainerSpec.BPE
        self.scores = {
            piece.piece: piece.score
            for piece in self.pieces
            if piece.type == PieceType.NORMAL
        }
        self._words_stand_alone = (
            self.normaliser.add_dummy_prefix
            and SPACE_MARKER in self.scores
            and (
                self.normaliser.remove_extra_whitespaces
                or not self.normaliser.precompiled_charsmap
            )
            and not any(
                SPACE_MARKER in piece.piece.lstrip(SPACE_MARKER)
                for piece in self.pieces
            )
        )

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into segments whose concatenated encodings equal the encoding of the full text.

        Text is split on single spaces, which the dummy prefix on each segment restores. If a piece
        in this model could span a split point, the text is left unsplit.
        """
        data, offsets = flatten_to_bytes(texts)
        is_space = data == ord(" ")
        marker = SPACE_MARKER.encode()
        split_mask = is_space & bool(self._words_stand_alone)
        split_mask[1:] &= ~is_space[:-1] & (data[:-1] != marker[-1])
        split_mask[:-1] &= ~is_space[1:] & (data[1:] != marker[0])
        non_empty = np.diff(offsets) > 0
        split_mask[offsets[:-1][non_empty]] = split_mask[offsets[1:][non_empty] - 1] = (
            False
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(data | split_mask * np.uint8(ord(_INVALID_UTF8_BYTE))),
        ]
        return pc.split_pattern(
            pa.Array.from_buffers(pa.large_binary(), len(texts), buffers),
            _INVALID_UTF8_BYTE,
        )
