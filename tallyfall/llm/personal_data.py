"""Finding personal data by weak supervision.

Strict rules find the plain cases. Looser patterns propose candidates, on which labelers vote from their form,
from gazetteers and from the words before them. The votes of the whole corpus are counted; from those counts,
expectation-maximisation estimates how reliable each labeler is, and the labels that follow train the classifier
that has the last word. Everything that touches a text is a Spark SQL function, and no text is shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    exp,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tallyfall.llm.batches import select_id_and_text, sanitised_text
from tallyfall.llm.label_model import fit_logistic_regression, fit_label_model
from tallyfall.llm.personal_kinds import (
    CANDIDATES,
    NON_PII_CUES,
    KINDS,
    RULES,
    Candidate,
    Rule,
    regex_alternation,
)
from tallyfall.llm.regex_spans import (
    Match,
    matches,
    replace_spans,
    deduplicate_sorted_array,
)
from tallyfall.sources.scratch import materialize

# Every PII match, regardless of kind, contains one of these characters.
_PREFILTER_PATTERN = r"[0-9@\[(]"


def _vote(in_favour: Column | None = None, against: Column | None = None) -> Column:
    """Return 1 (in favour), -1 (against) or 0 (abstain). ``against`` takes precedence."""
    vote = lit(0) if in_favour is None else in_favour.cast("int")
    return vote if against is None else when(against, -1).otherwise(vote)


def _has_preceding_cue(match: Match, cues: str) -> Column:
    """Check whether a cue word precedes the match, with at most three words in between."""
    return match.before.rlike(
        rf"(?iU)(?<!\p{{L}}){regex_alternation(cues)}(?:\W+\w+){{0,3}}\W*$"
    )


def _is_embedded(match: Match) -> Column:
    """Check whether the match is part of a longer word or path."""
    return match.before.rlike(r"[\w/]\z") | match.after.rlike(r"^[\w/]")


LABELERS: dict[str, Callable[[Candidate, Match], Column]] = {
    "regex_form": lambda spec, match: _vote(
        match.value.rlike(spec.usual), ~spec.valid(match.value)
    ),
    "regex_validity": lambda spec, match: _vote(against=~spec.valid(match.value)),
    "gazetteer_listed": lambda spec, match: _vote(
        match.value.rlike(spec.listed) if spec.listed else None
    ),
    "gazetteer_impersonal": lambda spec, match: _vote(
        against=match.value.rlike(spec.impersonal)
    ),
    "context_cue": lambda spec, match: _vote(_has_preceding_cue(match, spec.cues)),
    "context_impersonal": lambda spec, match: _vote(
        against=_has_preceding_cue(match, NON_PII_CUES)
    ),
    "context_embedded": lambda spec, match: _vote(against=_is_embedded(match)),
}

# Classifier features in addition to the kind and votes, for cases where the labelers abstain or disagree.
CONTEXT_FEATURES: dict[str, Callable[[Match], Column]] = {
    "assigned": lambda match: match.before.rlike(r"""[:=]\s*["']?$"""),
    "enclosed": lambda match: match.before.rlike(r"""["'<(]\z""")
    & match.after.rlike(r"""^["'>)]"""),
    "among_numbers": lambda match: match.before.rlike(r"[0-9] \z")
    & match.after.rlike("^ [0-9]"),
}


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression over PII kinds, votes and context features, with each labeler's estimated reliability."""

    reliabilities: dict[str, float]
    kind_weights: list[float]
    evidence_weights: list[float]

    def chance(self, candidate: Column) -> Column:
        """How likely a candidate is to be personal data."""
        log_odds = lit(self.kind_weights)[candidate["kind"]]
        for i, weight in enumerate(self.evidence_weights):
            log_odds += weight * candidate["evidence"][i]
        return 1 / (1 + exp(-log_odds))


def find_personal_data(docs: DataFrame, *, min_chance: float = 0.7) -> DataFrame:
    """Return each row's ``doc_id``, ``rule_spans`` and ``spans`` (rule matches plus accepted candidates).

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by kind, in
    :data:`KINDS` order, then by position; they may overlap but are deduplicated. Null or empty text has no
    spans, and long text is never truncated. Duplicate rows are preserved, empty input gives empty output, and
    other columns are dropped.
    """
    proposals = materialize(propose_spans(docs), "proposed-spans")
    return accept_spans(proposals, fit_span_classifier(proposals), min_chance)


def redact_personal_data(docs: DataFrame, *, min_chance: float = 0.7) -> DataFrame:
    """Replace each span that :func:`find_personal_data` detects in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the earliest one. Null text is returned empty, and long text
    is never truncated. Other columns and duplicate rows are preserved, and empty input gives empty output.
    The text is scanned twice, for training and for redaction, to avoid shuffling it in a join with its spans.
    """
    spans = _accepted_spans(
        *_proposal_columns(), fit_span_classifier(propose_spans(docs)), min_chance
    )
    sorted_spans = sort_array(
        transform(
            spans,
            lambda span: struct(
                *(span[name].alias(name) for name in ("start", "kind", "end"))
            ),
        )
    )
    placeholders = lit([f"<{kind.upper()}>" for kind in KINDS])
    redacted = replace_spans(
        col("text"), sorted_spans, lambda span: placeholders[span["kind"]]
    )
    return docs.withColumn("text", sanitised_text()).withColumn("text", redacted)


def propose_spans(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, its rule matches (``certain``) and its ``candidates`` with their features."""
    rule_spans, candidates = _proposal_columns()
    return select_id_and_text(docs).select(
        "doc_id", rule_spans.alias("certain"), candidates.alias("candidates")
    )


def fit_span_classifier(proposals: DataFrame) -> SpanClassifier:
    """Train on all candidates. Only counts by kind and evidence are collected, a few thousand rows at most."""
    count_rows = sorted(
        proposals.select(inline("candidates"))
        .groupBy("kind", "evidence")
        .count()
        .collect()
    )
    one_hot_kinds = np.eye(len(KINDS))[[row["kind"] for row in count_rows]]
    evidence = np.array([row["evidence"] for row in count_rows], float).reshape(
        -1, len(LABELERS) + len(CONTEXT_FEATURES)
    )
    counts = np.array([row["count"] for row in count_rows], float)
    label_model = fit_label_model(evidence[:, : len(LABELERS)], counts)
    weights = fit_logistic_regression(
        np.hstack([one_hot_kinds, evidence]), label_model.chances, counts
    ).tolist()
    reliabilities = dict(zip(LABELERS, label_model.reliabilities.tolist(), strict=True))
    return SpanClassifier(reliabilities, weights[: len(KINDS)], weights[len(KINDS) :])


def accept_spans(
    proposals: DataFrame, classifier: SpanClassifier, min_chance: float
) -> DataFrame:
    """Apply the classifier to proposed spans to produce the output of :func:`find_personal_data`."""

    def with_kind_names(spans: Column) -> Column:
        return transform(
            spans, lambda span: span.withField("kind", lit(list(KINDS))[span["kind"]])
        )

    sorted_spans = sort_array(
        _accepted_spans(col("certain"), col("candidates"), classifier, min_chance)
    )
    return proposals.select(
        "doc_id",
        with_kind_names(col("certain")).alias("rule_spans"),
        with_kind_names(deduplicate_sorted_array(sorted_spans)).alias("spans"),
    )


def _proposal_columns() -> tuple[Column, Column]:
    """Build column expressions for the rule matches in ``text`` and for its candidates with their features."""

    def extract_spans(
        specs: tuple[Rule | Candidate, ...], build_span: Callable[..., Column]
    ) -> Column:
        text = col("text")
        span_arrays = [
            apply_prefilter(
                spec.hint, matches(text, spec.pattern, partial(build_span, spec))
            )
            for spec in specs
        ]
        return apply_prefilter(_PREFILTER_PATTERN, array_compact(concat(*span_arrays)))

    def apply_prefilter(pattern: str, spans: Column) -> Column:
        return when(col("text").rlike(pattern), spans).otherwise(array())

    def build_rule_span(rule: Rule, match: Match) -> Column:
        return when(rule.valid(match.value), struct(*_span_fields(rule.kind, match)))

    def build_candidate_span(candidate: Candidate, match: Match) -> Column:
        votes = [labeler(candidate, match) for labeler in LABELERS.values()]
        context_features = [
            feature_fn(match).cast("int") for feature_fn in CONTEXT_FEATURES.values()
        ]
        return struct(
            *_span_fields(candidate.kind, match),
            array(*votes, *context_features).alias("evidence"),
        )

    return extract_spans(RULES, build_rule_span), extract_spans(
        CANDIDATES, build_candidate_span
    )


def _accepted_spans(
    rule_spans: Column,
    candidates: Column,
    classifier: SpanClassifier,
    min_chance: float,
) -> Column:
    accepted = F.filter(
        candidates, lambda candidate: classifier.chance(candidate) >= min_chance
    )
    return concat(
        rule_spans, transform(accepted, lambda span: span.dropFields("evidence"))
    )


def _span_fields(kind: str, match: Match) -> list[Column]:
    return [
        lit(KINDS.index(kind)).alias("kind"),
        match.start.alias("start"),
        match.end.alias("end"),
    ]
