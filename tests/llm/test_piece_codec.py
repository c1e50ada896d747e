import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyfall.functions.frames import create_small_dataframe
from tallyfall.llm import queries
from tallyfall.llm.piece_codec import PieceCodec, decode_pieces, rebuild_tokenizer
from tallyfall.llm.piece_model import SPACE_MARKER, PieceModel, PieceType, read_model
from tests.llm.corpus import assert_same_rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def make_unigram_model() -> ModelProto:
    """Build a small unigram model with synthetic scores, whitespace collapsing and byte fallback."""
    proto = ModelProto()
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        True,
    )
    proto.pieces.add(piece="<unk>", type=PieceType.UNKNOWN)
    proto.pieces.add(piece="<s>", type=PieceType.CONTROL)
    proto.pieces.add(piece="</s>", type=PieceType.CONTROL)
    for byte in range(256):
        proto.pieces.add(piece=f"<0x{byte:02X}>", type=PieceType.BYTE)
    scores = dict(
        _=-2.1, a=-3.3, b=-3.7, c=-4.3, ab=-4.9, bc=-4.1, _a=-3.05, _abc=-9.5, cab=-6.2
    )
    for piece, score in scores.items():
        proto.pieces.add(piece=piece.replace("_", SPACE_MARKER), score=score)
    return proto


def test_token_ids_match_sentencepiece_and_round_trip(
    spark, mixed_dir, mixed_documents, piece_library
):
    def build_expected_row(doc_id, text):
        ids = piece_library.encode(text or "")
        return doc_id, len(ids), True, SPACE_MARKER not in (text or ""), ids

    assert_same_rows(
        queries.sentencepiece(spark, mixed_dir),
        [build_expected_row(*row) for row in mixed_documents],
    )


def test_rebuilt_tokenizer_matches_sentencepiece_on_full_texts(piece_library):
    tokenizer = rebuild_tokenizer(
        PieceModel(read_model(queries.get_vocabulary_path(queries.PIECE_MODEL_FILE)))
    )

    @HYPOTHESIS_SETTINGS
    @given(
        st.text()
        | st.text("  ▁the\n.é", max_size=60)
        | st.integers(1, 70).map(lambda n: f"a{' ' * n}b")
    )
    def check(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids == piece_library.encode(text)
        assert tokenizer.decode(ids) == piece_library.decode(ids)

    check()


def test_rebuilds_unigram_model_from_scores():
    model_bytes = make_unigram_model().SerializeToString()
    codec = PieceCodec(model_bytes)
    processor = SentencePieceProcessor(model_proto=model_bytes)

    @HYPOTHESIS_SETTINGS
    @given(st.text("abc  é\n<s>", max_size=30))
    def check(text):
        ids, parity = codec.encode(pa.array([text]))
        assert (ids.to_pylist(), parity.tolist()) == ([processor.encode(text)], [True])
        assert codec.decode(ids).to_pylist() == [
            processor.decode(processor.encode(text))
        ]

    check()


@pytest.mark.parametrize("squeezes_spaces", [True, False])
@pytest.mark.parametrize("byte_fallback", [True, False])
def test_rebuilds_normalizer_from_precompiled_charsmap(squeezes_spaces, byte_fallback):
    proto = make_unigram_model()
    nfkc = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    proto.normalizer_spec.precompiled_charsmap = ModelProto.FromString(
        nfkc
    ).normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces, proto.trainer_spec.byte_fallback = (
        squeezes_spaces,
        byte_fallback,
    )
    if not byte_fallback:
        del proto.pieces[3:259]
    model_bytes = proto.SerializeToString()
    codec = PieceCodec(model_bytes)
    processor = SentencePieceProcessor(model_proto=model_bytes)
    ids, parity = codec.encode(pa.array(["ａｂｃ\u3000cab"]))
    assert (ids.to_pylist(), parity.tolist()) == ([processor.encode("abc cab")], [True])

    @HYPOTHESIS_SETTINGS
    @given(st.text("abc  ａｂ\t\n\xa0\u3000\u200b\u0301´ﬁ①é▁\x01", max_size=12))
    def check(text):
        ids, _ = codec.encode(pa.array([text]))
        assert ids.to_pylist() == [processor.encode(text)]
        assert codec.decode(ids).to_pylist() == [
            processor.decode(processor.encode(text))
        ]

    check()


def test_decoding_matches_sentencepiece_for_every_token_window(piece_library):
    ids = piece_library.encode("a\n\U0001f9ec\U00020000 and \ufffd\t\U0001f9ec")
    windows = [ids[start:end] for end in range(len(ids) + 1) for start in range(end)]
    codec = PieceCodec(
        read_model(queries.get_vocabulary_path(queries.PIECE_MODEL_FILE))
    )
    decoded = codec.decode(
        pa.array([[*window, 99_999] for window in windows], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == piece_library.decode(windows)


def test_parity_mismatch_is_flagged_and_falls_back_to_sentencepiece():
    model_bytes = make_unigram_model().SerializeToString()
    texts = ["abc <0x41>", "abc"]
    ids, parity = PieceCodec(model_bytes).encode(pa.array(texts))
    assert ids == pa.array(
        SentencePieceProcessor(model_proto=model_bytes).encode(texts), ids.type
    )
    assert parity.tolist() == [False, True]


def test_decoding_skips_control_null_and_out_of_range_ids(spark, piece_library):
    hello_ids = piece_library.encode("Hello \U0001f9ec")
    rows = [
        (1, [1, *hello_ids, 2]),
        (2, [None, -5, 99_999, *hello_ids]),
        (3, None),
        (4, []),
        (5, [0]),
    ]
    decoded_df = decode_pieces(
        create_small_dataframe(spark, rows, "doc_id long, ids array<int>").coalesce(1),
        queries.get_vocabulary_path(queries.PIECE_MODEL_FILE),
    )
    expected = [
        (1, "Hello \U0001f9ec"),
        (2, "Hello \U0001f9ec"),
        (3, ""),
        (4, ""),
        (5, piece_library.decode([0])),
    ]
    assert_same_rows(decoded_df.drop("ids"), expected)


def test_rejects_unsupported_model_type():
    proto = make_unigram_model()
    proto.trainer_spec.model_type = TrainerSpec.WORD
    with pytest.raises(ValueError, match="byte-pair and unigram"):
        PieceModel(proto.SerializeToString())
