"""Document quality scoring with an additive model trained on labelled documents.

All features are computed from the text alone and apply to any language that separates words with spaces.
"""

import string
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from tallyfall.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from tallyfall.llm.batches import Columns, with_computed_columns, distribute_package
from tallyfall.llm.text_signals import TextStats

_TERMINAL_PUNCTUATION = (b".", b"?", b"!", b'"')


def _share(count: int, total: int) -> float:
    return count / max(total, 1)


FEATURES: dict[str, Callable[[TextStats], float]] = {
    "words": lambda stats: stats.n_words,
    "word_length": lambda stats: _share(stats.word_chars, stats.n_words),
    "words_per_line": lambda stats: _share(stats.n_words, len(stats.lines)),
    "symbols": lambda stats: _share(stats.n_symbols, stats.n_words),
    "exclamations": lambda stats: _share(stats.count(b"!?"), stats.n_words),
    "punctuation": lambda stats: _share(
        stats.count(string.punctuation.encode()), stats.word_chars
    ),
    "bare_punctuation": lambda stats: _share(stats.n_bare_marks, stats.n_words),
    "capitals": lambda stats: _share(stats.n_capitals, stats.word_chars),
    "digits": lambda stats: _share(
        stats.count(string.digits.encode()), stats.word_chars
    ),
    "repeated_lines": lambda stats: _share(stats.n_dup_lines, len(stats.lines)),
    "repeated_phrases": lambda stats: _share(stats.n_repeat_words, stats.n_words),
    "stutters": lambda stats: _share(stats.n_stutters, stats.n_words),
    "commonest_word": lambda stats: _share(
        max(Counter(stats.words).values(), default=0), stats.n_words
    ),
    "finished_lines": lambda stats: _share(
        sum(line.rstrip().endswith(_TERMINAL_PUNCTUATION) for line in stats.lines),
        len(stats.lines),
    ),
    "compressed_size": lambda stats: _share(
        len(zstandard.compress(stats.data, 1)), len(stats.data)
    ),
}


def with_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` column with the values of :data:`FEATURES` in order. Null text is treated as empty."""

    def extract_features(texts: pa.Array) -> Columns:
        return [
            [
                [feature_fn(stats) for feature_fn in FEATURES.values()]
                for stats in map(TextStats, texts.to_pylist())
            ]
        ]

    return with_computed_columns(docs, extract_features, "features array<double>")


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` on a deterministic sample of at most ``max_examples`` documents.

    Labels other than 0 and 1 are ignored, and a document with both is treated as 0. If no documents are
    labelled, the model scores everything 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    examples = features_df.select("doc_id", "features").join(valid_labels, "doc_id")
    # Downsample first so the total rows sent by all tasks stay near the limit, regardless of the task count.
    sample_key = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    downsampled = examples.filter(
        sample_key < 1.1 * max_examples / max(examples.count(), 1)
    )
    sample = downsampled.orderBy(sample_key, "features").limit(max_examples).toArrow()
    return fit_additive_model(
        _to_feature_matrix(sample["features"].combine_chunks()),
        sample["quality"].to_numpy(),
        boosting,
    )


def score_quality(features_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that a document is high quality given its ``features``.

    Every row is scored, including null, empty and very long text, and identical texts get the same score.
    An existing ``score`` column is overwritten, and empty input gives empty output.
    """

    @arrow_udf("double")
    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    distribute_package(features_df.sparkSession)
    return features_df.withColumn("score", score_batch("features"))


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))
