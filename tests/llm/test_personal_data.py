"""All addresses, numbers and credentials in this module are synthetic test data."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tallyfall.llm import queries
from tallyfall.llm.label_model import fit_logistic_regression, fit_label_model
from tallyfall.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.corpus import (
    assert_same_rows,
    make_documents_df,
    generate_text,
    write_corpus,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rule_spans_match_reference_and_appear_in_final_spans(
    spark, tmp_path, mixed_documents
):
    parts = [
        "a@b.c",
        "x",
        "@",
        ".",
        "_",
        "-",
        " ",
        "\n",
        "+",
        "\U0001f600",
        "1.2.3.4",
        "0255",
        "256",
    ]
    parts += ["+1 (234) 567-89", "4111 1111 1111 1111", "4111111111111112", "0"]
    rng = random.Random(0)
    texts = [text for _, text in mixed_documents] + [
        "".join(rng.choices(parts, k=40)) for _ in range(400)
    ]
    for row in queries.personal_data(
        spark, write_corpus(tmp_path, enumerate(texts))
    ).collect():
        expected = reference_pii_spans(texts[row.doc_id] or "")
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PII_RULES
        ]
        assert [span for span in row.spans.split(",") if span in expected] == expected


def test_classifier_detects_pii_missed_by_rules_without_false_positives(spark):
    hex_token = "9f2c4e7a1b8d3f6052ac94e17b3d8f60a2c5e971"
    cases = {
        "write to ann [at] example [dot] org today": [
            ("email", "ann [at] example [dot] org")
        ],
        "please call (415) 555-0134 now": [("phone", "(415) 555-0134")],
        "amex 3782 822463 10005 expires": [("card", "3782 822463 10005")],
        "4111111111111111 5555555555554444": [
            ("card", "4111111111111111"),
            ("card", "5555555555554444"),
        ],
        "my ssn is 219-09-9999.": [("ssn", "219-09-9999")],
        "login from 2001:db8::7334 failed": [("ip", "2001:db8::7334")],
        f'token = "{hex_token}"': [("secret", hex_token)],
        f"fixed in commit {hex_token}": [],
        "order 415-555-0134 has shipped": [],
        "the number 4111111111111112 fails its check": [],
        "at 12:30:45 we saw 1.2.3.999": [],
        generate_text(1, 200): [],
    }
    texts = list(cases)
    for row in find_personal_data(make_documents_df(spark, enumerate(texts))).collect():
        text = texts[row.doc_id]
        assert [
            (span.kind, text[span.start : span.end]) for span in row.spans
        ] == cases[text]
        assert row.rule_spans == []


def test_long_runs_and_many_matches_do_not_overflow_stack_or_hang(spark):
    texts = [
        "7" * 200_000,
        "a" * 200_000 + " @",
        "1 " * 100_000,
        "x@" + "y." * 50_000 + "z",
        "ab@c.de " * 20_000,
    ]
    rows = (
        find_personal_data(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.rule_spans) for row in rows] == [0, 0, 0, 1, 20_000]
    assert rows[4].rule_spans[-1] == ("email", 159_992, 159_999)


def test_redaction_replaces_all_spans_and_preserves_other_text(spark):
    cases = {
        "\U0001f600 é ann@example.org\nor +1 (415) 555-0134!": "\U0001f600 é <EMAIL>\nor <PHONE>!",
        "write to ann [at] example [dot] org today": "write to <EMAIL> today",
        "to a8.8.8.8b9.9.9.9c@example.org now": "to <EMAIL> now",
        "8.8.8.8+14155550134": "<IP><PHONE>",
        "ü ab@c.de " * 5000: "ü <EMAIL> " * 5000,
        generate_text(1, 200): generate_text(1, 200),
        "": "",
        None: "",
    }
    rows = [*enumerate(cases), *[(None, "ann@example.org")] * 2]
    expected = [*enumerate(cases.values()), *[(None, "<EMAIL>")] * 2]
    assert_same_rows(redact_personal_data(make_documents_df(spark, rows)), expected)
    assert redact_personal_data(make_documents_df(spark, [])).isEmpty()


def test_does_not_require_python_on_executors(spark, mixed_dir):
    session = spark.newSession()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(session.sparkContext, "pythonExec", "no-such-python")
        assert (
            queries.personal_data(session, mixed_dir).filter("spans != ''").count() > 0
        )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], 20_000)
    votes = true_labels[:, None] * np.where(rng.random((20_000, 4)) < accuracies, 1, -1)
    votes *= rng.random((20_000, 4)) < 0.8
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    model = fit_label_model(patterns, counts)
    assert model.reliabilities == pytest.approx(accuracies, abs=0.02)
    predictions = np.sign(
        patterns @ fit_logistic_regression(patterns, model.chances, counts)
    )[pattern_indices]
    assert (
        np.mean(predictions == true_labels)
        > np.mean(np.sign(votes.sum(axis=1) + 0.5) == true_labels) + 0.03
    )
