import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfall.llm import queries
from tallyfall.llm.quality_rules import (
    RULES,
    RuleEstimate,
    Rule,
    apply_cascade,
    order_by_cost_per_rejection,
    profile_rules,
)
from tallyfall.llm.text_signals import TextStats
from tests.llm.corpus import assert_same_rows, make_documents_df, generate_text


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        n_duplicate_lines,
        n_repeat_words,
        failed,
    )


def test_quality_metrics_match_reference(spark, mixed_dir, mixed_documents):
    result_df = queries.quality_rules(spark, mixed_dir)
    assert_same_rows(
        result_df.drop("kept"),
        [
            (doc_id, *reference_quality_metrics(text or ""))
            for doc_id, text in mixed_documents
        ],
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from("ab"), max_size=40).map(" ".join))
def test_overlapping_repeats_count_each_word_once(text):
    assert TextStats(text).n_repeat_words == reference_quality_metrics(text)[4]


def test_rules_reject_low_quality_text_regardless_of_order(spark):
    words = generate_text(1, 100).split()
    # Synthetic texts, keyed by the rule each is designed to fail (None passes every rule).
    texts = {
        None: generate_text(1, 100),
        "too_short": " ".join(words[:9]),
        "repeated_phrases": " ".join(words + words[:30]),
        "repeated_lines": "\nMore\n".join(words),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "symbols": "## ".join(words),
        "bare_punctuation": " - ".join(words),
        "shouting": " ".join(words).upper(),
        "word_length": " ".join(word * 9 for word in words),
    }
    docs = make_documents_df(spark, enumerate(texts.values()))
    assert_same_rows(
        apply_cascade(docs, RULES).select("doc_id", "rejected_by"), enumerate(texts)
    )
    assert_same_rows(
        apply_cascade(docs, RULES[::-1]).filter("kept").select("doc_id"), [(0,)]
    )


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = [
        Rule("empty", lambda stats: not stats.n_words),
        Rule("sparse", lambda stats: stats.n_chars / stats.n_words > 9),
    ]
    result_df = apply_cascade(
        make_documents_df(spark, [(1, None), (2, "two words")]), rules
    )
    assert_same_rows(
        result_df.select("doc_id", "kept", "rejected_by"),
        [(1, False, "empty"), (2, True, None)],
    )


def test_rules_are_ordered_by_cost_per_rejection(spark):
    slow_rule = Rule(
        "slow", lambda stats: sum(range(200_000)) > 0 and stats.n_words < 20
    )
    noop_rule = Rule("idle", lambda stats: sum(range(200_000)) < 0)
    fast_rule = Rule("quick", lambda stats: stats.n_words < 10)
    estimates = profile_rules(
        make_documents_df(spark, [(n, generate_text(n, n)) for n in range(39)]),
        [noop_rule, slow_rule, fast_rule],
        1000,
    )
    assert [estimate.rejected_share for estimate in estimates] == [
        0.5 / 40,
        20.5 / 40,
        10.5 / 40,
    ]
    assert order_by_cost_per_rejection(estimates) == [fast_rule, slow_rule, noop_rule]
    assert order_by_cost_per_rejection(
        [RuleEstimate(fast_rule, 1.0, 0.01), RuleEstimate(slow_rule, 5.0, 0.5)]
    ) == [slow_rule, fast_rule]


def test_rule_results_match_quality_labels(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    result_df = queries.quality_rules(spark, corpus_dir).join(
        queries.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in result_df.filter("NOT base_failed").collect()
    )
    assert confusion_matrix[0, True] == confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] and confusion_matrix[1, True]
