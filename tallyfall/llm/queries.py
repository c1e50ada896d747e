"""Queries that run each corpus operator on a full ``documents`` table and return a compact result per document.

Vocabulary files are read from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallyfall.llm.batches import Columns, map_batches
from tallyfall.llm.decontamination import flag_contaminated
from tallyfall.llm.line_dedup import deduplicate_lines
from tallyfall.llm.personal_data import find_personal_data
from tallyfall.llm.personal_kinds import RULES
from tallyfall.llm.piece_codec import encode_pieces
from tallyfall.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    with_features,
)
from tallyfall.llm.quality_rules import (
    MAX_REPEAT_PERCENT,
    MIN_WORDS,
    evaluate_quality_rules,
)
from tallyfall.llm.simhash import find_near_duplicate_groups
from tallyfall.llm.substring_dedup import remove_repeated_strings
from tallyfall.llm.text_encoders import WordEncoder
from tallyfall.llm.token_counts import count_tokens
from tallyfall.llm.token_files import read_token_files, write_token_files
from tallyfall.sources.scratch import materialize, new_scratch_dir

PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``labels`` table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_counts(
    spark: SparkSession,
    corpus_dir: str,
    *,
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a context window of ``limit`` tokens."""
    counts_df = count_tokens(
        _read_documents(spark, corpus_dir),
        get_vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir),
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def token_files(
    spark: SparkSession,
    corpus_dir: str,
    *,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, token count and checksum."""

    def compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for *metadata_cols, ids in (batch.columns for batch in batches):
            values = ids.values.to_numpy().astype("<i4", copy=False)
            yield *metadata_cols, [
                zlib.crc32(values[start:end])
                for start, end in pairwise(ids.offsets.to_pylist())
            ]

    path = output_dir or new_scratch_dir(spark, "token-files")
    encoder = WordEncoder(
        get_vocabulary_path(WORD_TOKENIZER_FILE, tokenizer_dir), end_id=1
    )
    write_token_files(_read_documents(spark, corpus_dir), path, encoder)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(read_token_files(spark, path), compute_checksums, schema)


def quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it is too short or repetitive, and whether it is kept."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    evaluated_df = evaluate_quality_rules(
        _read_documents(spark, corpus_dir), measures=measures
    )
    return evaluated_df.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII spans, and all spans as ``kind:start:end``."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("rule_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        entries = transform(
            spans_col,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(entries, ",")

    return find_personal_data(_read_documents(spark, corpus_dir)).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in RULES),
        sha2(format_spans("rule_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def decontamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the matched items and the degree of overlap."""
    return flag_contaminated(
        _read_documents(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of its deduplicated text."""
    deduped_df = deduplicate_lines(_read_documents(spark, corpus_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def sentencepiece(
    spark: SparkSession, corpus_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids, with flags for library parity and round-trip decoding."""
    encoded_df = encode_pieces(
        _read_documents(spark, corpus_dir),
        get_vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir),
    )
    return encoded_df.select("doc_id", "n_tokens", "parity", "round_trip", "ids")


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's fingerprint in hexadecimal and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_documents(spark, corpus_dir))
    return groups_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of duplicate bytes and spans removed per document, and a digest of the remaining bytes."""
    return remove_repeated_strings(_read_documents(spark, corpus_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train a quality classifier and score every document. Labels for a third of the ids are held out of training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    features_df = materialize(
        with_features(_read_documents(spark, corpus_dir)).drop("text"),
        "quality-features",
    )
    model = fit_quality_model(
        features_df, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(features_df, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents").select("doc_id", "text")
