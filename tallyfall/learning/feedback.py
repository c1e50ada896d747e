"""Tokenization of churn feedback and classification by reason code."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    log,
    lower,
    regexp_extract_all,
    struct,
    trim,
    when,
)

from tallyfall.functions.dates import timestamp_ntz_literal
from tallyfall.functions.joins import lookup_join
from tallyfall.functions.numbers import coalesce_zero
from tallyfall.sources.scratch import materialize

# Valid churn reason codes.
REASONS = ("pricing", "budget", "features", "reliability", "support", "competitor")

# Scripts that are written without spaces. Each of their characters is a separate token.
UNSPACED_SCRIPT_CHARS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}ー"

_ALPHANUMERIC_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPT_CHARS}]]++"
SPACED_WORD_PATTERN = rf"{_ALPHANUMERIC_PATTERN}(?:['’/]{_ALPHANUMERIC_PATTERN})?"
_WORD_PATTERN = rf"[{UNSPACED_SCRIPT_CHARS}]|{SPACED_WORD_PATTERN}"

# Fixed-point unit for log probabilities, so that identical texts get identical scores in any summation order.
_LOG_UNIT = 1e-9


def tokenize_words(text: Column) -> Column:
    """Split text in any script into lowercase word tokens."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def filter_events_with_feedback(churn_events: DataFrame) -> DataFrame:
    """Return the events whose feedback contains a non-whitespace character."""
    return churn_events.filter(col("feedback_text").rlike(r"(?U)\S"))


def predict_churn_reasons(
    raw_churn_events: DataFrame, training_cutoff: date
) -> DataFrame:
    """Predict the reason for every event with feedback, using naive Bayes over unigrams and bigrams.

    The model is trained only on events with a valid reason code that were loaded before ``training_cutoff``.
    Term counts are kept in a table and joined, so the vocabulary size is not capped.
    """
    normalised_code = lower(trim("reason_code"))
    label = when(normalised_code.isin(*REASONS), normalised_code)
    events = filter_events_with_feedback(raw_churn_events).select(
        "churn_event_id",
        label.alias("stated_reason"),
        (
            label.isNotNull()
            & (col("loaded_at") < timestamp_ntz_literal(training_cutoff))
        ).alias("is_training"),
        "feedback_text",
    )
    # The last word forms no bigram. The empty sentinel term keeps explode from dropping texts that have no tokens.
    terms = expr(
        "concat(words, transform(words, (word, i) -> concat_ws(' ', word, get(words, i + 1))), array(''))"
    )
    tokenized = events.distinct().withColumn(
        "words", tokenize_words(col("feedback_text"))
    )
    event_terms = tokenized.withColumn("term", explode(array_distinct(terms))).drop(
        "feedback_text", "words"
    )
    return _classify_naive_bayes(materialize(event_terms, "feedback-terms"))


def _classify_naive_bayes(event_terms: DataFrame) -> DataFrame:
    """Classify events from one row per event and term. Every event has the empty term, whose counts give the priors."""
    class_counts = (
        count_if(col("stated_reason") == reason).alias(reason) for reason in REASONS
    )
    term_counts = materialize(
        event_terms.filter("is_training").groupBy("term").agg(*class_counts),
        "term-counts",
    )
    totals = term_counts.agg(
        count("*").alias("vocabulary"),
        *(
            expr(f"array(max(if(term = '', {reason}, 0)), sum({reason})) as {reason}")
            for reason in REASONS
        ),
    ).head()

    def neg_log_posterior(reason: str) -> Column:
        num_events, num_terms = totals[reason]
        log_likelihood = F.sum(
            (
                log((col(reason) + 1) / (num_terms + totals["vocabulary"])) / _LOG_UNIT
            ).cast("bigint")
        )
        return -(
            coalesce_zero(log_likelihood) + round(math.log(num_events + 1) / _LOG_UNIT)
        )

    scores = [
        struct(neg_log_posterior(name).alias("by"), lit(name).alias("name"))
        for name in REASONS
        if totals[name][0]
    ]
    prediction = array_min(array(*scores))["name"] if scores else lit(REASONS[0])
    return (
        lookup_join(event_terms, term_counts, ["term"], spread_by="churn_event_id")
        .groupBy("churn_event_id", "stated_reason", "is_training")
        .agg(prediction.alias("predicted_reason"))
    )
