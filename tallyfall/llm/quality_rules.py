"""Filter low-quality documents with a rule cascade that short-circuits on the first rejection.

A document is kept if no rule rejects it, so rule order affects only the cost, never which documents are kept.
Expected cost is minimized by running rules in descending order of rejections per second, estimated from a sample.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_if

from tallyfall.llm.batches import (
    Columns,
    with_computed_columns,
    select_id_and_text,
    iter_chunks,
    map_batches,
)
from tallyfall.llm.text_signals import TextStats


@dataclass(frozen=True)
class Rule:
    """A named predicate that returns True if a text should be rejected."""

    name: str
    rejects: Callable[[TextStats], bool]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's estimated standalone runtime per document and its rejection rate."""

    rule: Rule
    seconds: float
    rejected_share: float


MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

RULES = (
    Rule("too_short", lambda stats: stats.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda stats: 100 * stats.n_repeat_words > MAX_REPEAT_PERCENT * stats.n_words,
    ),
    Rule("repeated_lines", lambda stats: stats.n_dup_lines > 0.4 * len(stats.lines)),
    Rule("stuttering", lambda stats: stats.n_stutters > 0.3 * stats.n_words),
    Rule(
        "symbols",
        lambda stats: stats.n_symbols > 2 and stats.n_symbols > 0.1 * stats.n_words,
    ),
    Rule("bare_punctuation", lambda stats: stats.n_bare_marks > 0.3 * stats.n_words),
    Rule("shouting", lambda stats: stats.n_capitals > 0.4 * stats.word_chars),
    Rule(
        "word_length",
        lambda stats: not 2 * stats.n_words <= stats.word_chars <= 20 * stats.n_words,
    ),
)


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    measures: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Order the rules by profiling about ``sample_size`` documents, then apply them to all documents.

    Each row, including duplicates, is evaluated on its full text; null and empty texts are rejected as too short.
    The columns added by :func:`apply_cascade` overwrite any with the same name, and empty input gives empty output.
    If several rules reject a document, ``rejected_by`` depends on the profiled order, but ``kept`` never does.
    """
    return apply_cascade(
        docs,
        order_by_cost_per_rejection(profile_rules(docs, rules, sample_size)),
        measures,
    )


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], measures: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the first rule that rejects the document. Later rules are skipped.

    ``measures`` names the :class:`TextStats` counts to add for every document. A null or empty text has no words,
    so the default rules reject it.
    """

    def evaluate_text(stats: TextStats) -> tuple:
        rejected_by = next((rule.name for rule in rules if rule.rejects(stats)), None)
        return (
            *(getattr(stats, name) for name in measures),
            rejected_by is None,
            rejected_by,
        )

    def evaluate_batch(texts: pa.Array) -> Columns:
        return zip(
            *(evaluate_text(TextStats(text)) for text in texts.to_pylist()), strict=True
        )

    columns = [
        *(f"{name} long" for name in measures),
        "kept boolean",
        "rejected_by string",
    ]
    return with_computed_columns(docs, evaluate_batch, ", ".join(columns))


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int
) -> list[RuleEstimate]:
    """Profile each rule on a sample. Rejection rates are smoothed so rules that never fire still rank by cost."""

    def time_rule(rule_idx: int, text: str) -> tuple[int, float, bool]:
        stats = TextStats(text)
        start_time = time.perf_counter()
        rejected = rules[rule_idx].rejects(stats)
        return rule_idx, time.perf_counter() - start_time, rejected

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "text"):
            texts = chunk["text"].to_pylist()
            yield zip(
                *(
                    time_rule(rule_idx, text)
                    for rule_idx in range(len(rules))
                    for text in texts
                ),
                strict=True,
            )

    sample_df = select_id_and_text(docs).sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    metrics_df = (
        map_batches(
            sample_df, profile_batches, "rule int, seconds double, rejected boolean"
        )
        .groupBy("rule")
        .agg(avg("seconds"), (count_if("rejected") + 0.5) / (count("*") + 1))
    )
    metrics_by_rule = {
        rule_idx: (seconds, rate) for rule_idx, seconds, rate in metrics_df.collect()
    }
    return [
        RuleEstimate(rule, *metrics_by_rule.get(rule_idx, (0.0, 0.5)))
        for rule_idx, rule in enumerate(rules)
    ]


def order_by_cost_per_rejection(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Return the rules sorted by ascending cost per rejection. The sort is stable."""
    return [
        estimate.rule
        for estimate in sorted(estimates, key=lambda e: e.seconds / e.rejected_share)
    ]
