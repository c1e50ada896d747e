"""Corpus preprocessing pipeline: quality filtering, line and near-duplicate removal, decontamination, tokenization.

Each stage takes the session, the previous stage's output, and the directory of the corpus tables.
All stages except the last preserve their input columns, regardless of their names. Every stage processes
the full text, allows nulls in other columns, and returns empty output for empty input. Duplicate rows are
processed identically until the near-duplicate stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tallyfall.llm.decontamination import drop_contaminated
from tallyfall.llm.line_dedup import deduplicate_lines
from tallyfall.llm.piece_codec import encode_pieces
from tallyfall.llm.quality_rules import evaluate_quality_rules
from tallyfall.llm.queries import PIECE_MODEL_FILE, read_table, get_vocabulary_path
from tallyfall.llm.simhash import drop_near_duplicates
from tallyfall.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Null and empty texts are rejected as too short."""
    return (
        evaluate_quality_rules(_with_original_row(docs))
        .filter("kept")
        .select("original.*")
    )


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and update ``n_chars`` if present. Null text becomes an empty string."""
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    return (
        deduplicate_lines(_with_original_row(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain any item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with SentencePiece token ids, validated against the library and by round-trip decoding."""
    return encode_pieces(docs, get_vocabulary_path(PIECE_MODEL_FILE)).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_shared_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Copy the input row into a struct so that columns added by an operator cannot overwrite its values."""
    return docs.select("doc_id", "text", struct("*").alias("original"))
