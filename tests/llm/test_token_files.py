import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyfall.llm import queries
from tallyfall.llm.text_encoders import TextEncoder, WordEncoder
from tallyfall.llm.token_files import (
    TokenFileLayout,
    read_shards,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


def reference_token_ids(tokenizer_file, texts, end_id):
    tokenizer = Tokenizer.from_file(queries.get_vocabulary_path(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def test_token_files_match_reference_ids_in_doc_id_order(
    spark, mixed_dir, mixed_documents
):
    rows = sorted(
        queries.token_files(spark, mixed_dir).collect(), key=lambda row: row.start
    )
    ids_per_doc = reference_token_ids(
        queries.WORD_TOKENIZER_FILE, [text for _, text in mixed_documents], 1
    )
    expected = [
        (
            doc_id,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for (doc_id, _), token_ids in zip(mixed_documents, ids_per_doc, strict=True)
    ]
    assert sorted(
        ((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows), key=repr
    ) == sorted(expected, key=repr)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    doc_ids = [-1 if row.doc_id is None else row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids)


def test_word_encoder_matches_text_encoder():
    path = queries.get_vocabulary_path(queries.WORD_TOKENIZER_FILE)
    word_encoder = WordEncoder(path, end_id=1)
    text_encoder = TextEncoder(path, end_id=1)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.text() | st.text("aJsÉßİ\u030c.,!'1  \n\x1c\xa0", max_size=40),
            min_size=1,
            max_size=4,
        )
    )
    def check(texts):
        assert word_encoder.encode(pa.array(texts)) == text_encoder.encode(
            pa.array(texts)
        )

    check()


def test_whitespace_preserving_tokenizer_requires_text_encoder():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    encoder = TextEncoder(
        queries.get_vocabulary_path("byte_bpe_50k.json"), end_id=50256
    )
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        "byte_bpe_50k.json", texts, 50256
    )
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(queries.get_vocabulary_path("byte_bpe_50k.json"), end_id=50256)


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_shards_follow_layout_and_support_pushdown_and_column_pruning(
    spark, tmp_path, capsys, encoding, stored_as
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [generate_text(seed, 100) for seed in range(300)]
    encoder = WordEncoder(
        queries.get_vocabulary_path(queries.WORD_TOKENIZER_FILE), end_id=1
    )
    layout = TokenFileLayout(
        encoding, row_group_bytes=16_000, page_bytes=4_000, page_rows=8
    )
    write_token_files(
        make_documents_df(session, reversed(list(enumerate(texts)))),
        str(tmp_path),
        encoder,
        layout,
    )

    files = sorted((tmp_path / "tokens").glob("*.parquet"))
    assert len(files) == read_shards(session, str(tmp_path)).count() == 3
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(300))
    footer = pq.read_metadata(files[0])
    doc_id_chunk = footer.row_group(0).column(0)
    ids_chunk = footer.row_group(0).column(4)
    assert footer.num_row_groups > 1
    assert (
        "DELTA_BINARY_PACKED" in doc_id_chunk.encodings
        and stored_as in ids_chunk.encodings
    )
    assert doc_id_chunk.has_column_index and ids_chunk.has_offset_index

    expected = reference_token_ids(queries.WORD_TOKENIZER_FILE, texts, 1)
    filtered_df = read_token_files(session, str(tmp_path)).filter("doc_id = 250")
    assert filtered_df.collect() == [
        (250, sum(map(len, expected[:250])), len(expected[250]), expected[250])
    ]
    filtered_df.select("start").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,250)" in plan and "ids:array" not in plan
