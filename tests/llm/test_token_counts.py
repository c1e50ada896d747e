import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tallyfall.llm import queries
from tallyfall.llm.piece_model import read_model
from tallyfall.llm.token_counts import BpeTokenCounter, count_merges, count_tokens
from tallyfall.llm.word_cache import WordCache
from tests.llm.corpus import assert_same_rows


def test_token_counts_match_sentencepiece(
    spark, mixed_dir, mixed_documents, piece_library
):
    def build_expected_row(doc_id, text):
        n_tokens = len(piece_library.encode(text or ""))
        return doc_id, len((text or "").encode()), n_tokens, n_tokens > 4096

    assert_same_rows(
        queries.token_counts(spark, mixed_dir),
        [build_expected_row(*row) for row in mixed_documents],
    )


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges("abcd", {"ab": 2, "bc": 1, "cd": 3}) == 1
    assert count_merges("abcd", {"ab": 1, "bc": 1, "cd": 1}) == 2
    assert count_merges("abcd", {"bc": 1, "abc": 3, "bcd": 2, "abcd": 4}) == 3
    assert count_merges("", {}) == 0


@pytest.mark.parametrize(
    ("prefix", "squeeze"), [(True, False), (True, True), (False, False)]
)
def test_token_counts_match_sentencepiece_across_whitespace_settings(prefix, squeeze):
    proto = ModelProto.FromString(
        read_model(queries.get_vocabulary_path(queries.PIECE_MODEL_FILE))
    )
    (
        proto.normalizer_spec.add_dummy_prefix,
        proto.normalizer_spec.remove_extra_whitespaces,
    ) = (prefix, squeeze)
    model_bytes = proto.SerializeToString()
    counter = BpeTokenCounter(model_bytes)
    processor = SentencePieceProcessor(model_proto=model_bytes)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.text() | st.text("  ▁the\n.é\U0001f9ec", max_size=60))
    def check(text):
        assert counter.count(pa.array([text])).tolist() == [len(processor.encode(text))]

    check()


def test_overwrites_conflicting_columns_and_repairs_invalid_utf8(spark):
    docs = spark.sql(
        "SELECT 'old' AS N_TOKENS, 7 AS `a.b`, cast(x'61ff' AS string) AS text"
    )
    counts_df = count_tokens(
        docs, queries.get_vocabulary_path(queries.PIECE_MODEL_FILE)
    )
    assert counts_df.columns == ["a.b", "text", "n_bytes", "n_tokens"]
    assert_same_rows(counts_df.drop("text"), [(7, 4, 2)])


def test_word_cache_recomputes_only_after_eviction():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or pc.binary_length(words),
        max_bytes=25,
    )
    assert cache.look_up(pa.array(["a", "bb", "a"])).to_pylist() == [1, 2, 1]
    assert cache.look_up(pa.array(["bb", "ccc"])).to_pylist() == [2, 3]
    assert cache_misses == ["a", "bb", "ccc"]
    assert cache.look_up(pa.array(["ccc", "a"])).to_pylist() == [3, 1]
    assert cache_misses == ["a", "bb", "ccc", "a"]
