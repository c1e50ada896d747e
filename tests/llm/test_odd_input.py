"""Every operator must give the same results when input columns collide with its own column names."""

import pytest
from pyspark.sql.functions import lit

from tallyfall.functions.frames import create_small_dataframe
from tallyfall.llm import queries
from tallyfall.llm.decontamination import drop_contaminated, flag_contaminated
from tallyfall.llm.line_dedup import deduplicate_lines
from tallyfall.llm.personal_data import find_personal_data, redact_personal_data
from tallyfall.llm.piece_codec import encode_pieces
from tallyfall.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    with_features,
)
from tallyfall.llm.quality_rules import evaluate_quality_rules
from tallyfall.llm.simhash import drop_near_duplicates
from tallyfall.llm.substring_dedup import remove_repeated_strings
from tallyfall.llm.text_encoders import TextEncoder
from tallyfall.llm.token_counts import count_tokens
from tallyfall.llm.token_files import read_token_files, write_token_files
from tallyfall.sources.scratch import new_scratch_dir
from tests.llm.corpus import assert_same_rows, make_documents_df, generate_text

ROWS = [
    (1, generate_text(1, 60)),
    (1, generate_text(1, 60)),
    (2, generate_text(2, 60) + " made.up@example.org"),
    (None, None),
    (3, ""),
]

CONFLICTING_COLUMNS = """
    a.b anchor candidates containment content copy count features fingerprint has_id id identity ids item_id kept key
    keys n_bytes n_lines n_tokens offset owner rejected_by row score shard spans split start text_hash
""".split()


def items(docs):
    return create_small_dataframe(
        docs.sparkSession, [(0, generate_text(2, 20))], "item_id long, text string"
    )


def token_files(docs):
    path = new_scratch_dir(docs.sparkSession, "tokens")
    write_token_files(
        docs,
        path,
        TextEncoder(queries.get_vocabulary_path(queries.WORD_TOKENIZER_FILE), end_id=1),
    )
    return read_token_files(docs.sparkSession, path)


def scored(docs):
    features_df = with_features(docs)
    labels_df = create_small_dataframe(
        docs.sparkSession, [(1, 1)], "doc_id long, quality int"
    )
    return score_quality(features_df, fit_quality_model(features_df, labels_df))


OPERATORS = {
    "token counts": lambda docs: count_tokens(
        docs, queries.get_vocabulary_path(queries.PIECE_MODEL_FILE)
    ),
    "token files": token_files,
    "quality rules": lambda docs: evaluate_quality_rules(docs).drop("rejected_by"),
    "personal data": find_personal_data,
    "redaction": redact_personal_data,
    "flag leaks": lambda docs: flag_contaminated(docs, items(docs)),
    "drop leaks": lambda docs: drop_contaminated(docs, items(docs)),
    "line dedup": deduplicate_lines,
    "sentencepiece": lambda docs: encode_pieces(
        docs, queries.get_vocabulary_path(queries.PIECE_MODEL_FILE)
    ),
    "simhash": drop_near_duplicates,
    "substring dedup": remove_repeated_strings,
    "quality scores": scored,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_column_names_do_not_affect_results(spark, name):
    docs = make_documents_df(spark, ROWS)
    expected_df = OPERATORS[name](docs)
    actual_df = OPERATORS[name](
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("other")))
    )
    assert_same_rows(
        actual_df.select(*expected_df.columns), map(tuple, expected_df.collect())
    )
