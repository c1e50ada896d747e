import zlib

import numpy as np

from tallyfall.functions.frames import create_small_dataframe
from tallyfall.llm import quality_classifier, queries
from tallyfall.llm.additive_model import BoostingConfig, fit_additive_model
from tallyfall.llm.quality_classifier import fit_quality_model, with_features
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_same_rows,
    make_documents_df,
    generate_text,
    write_corpus,
)


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_recall_meets_threshold_for_each_class(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    rows = (
        queries.quality_scores(spark, corpus_dir)
        .join(queries.read_table(spark, corpus_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_and_edge_cases_are_scored(spark, tmp_path_factory):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *(
            (n, generate_text(n, 50).upper() if n % 2 else generate_text(n, 50))
            for n in range(100, 160)
        ),
    ]
    original_labels = [(n, 1 - n % 2) for n in range(100, 160)] + [
        (0, None),
        (None, 1),
        (2, 7),
        (51, 0),
        (51, 1),
    ]
    flipped_labels = [
        (n, 1 - label if is_held_out(n) and label in (0, 1) else label)
        for n, label in original_labels
    ]
    original_scores_df, flipped_scores_df = (
        queries.quality_scores(
            spark,
            write_corpus(tmp_path_factory.mktemp("labelled"), rows, labels=labels),
        )
        for labels in (original_labels, flipped_labels)
    )
    scored_rows = original_scores_df.collect()
    assert_same_rows(flipped_scores_df, map(tuple, scored_rows))
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all(
        row.predicted == 1 - row.doc_id % 2
        for row in scored_rows
        if (row.doc_id or 0) >= 100
    )


def test_score_defaults_to_one_half_without_labels(spark, mixed_dir):
    assert_same_rows(
        queries.quality_scores(spark, mixed_dir)
        .select("score", "predicted")
        .distinct(),
        [(0.5, 1)],
    )


def test_training_sample_respects_max_examples(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier,
        "fit_additive_model",
        lambda features, labels, boosting: len(labels),
    )
    features_df = with_features(
        make_documents_df(spark, [(n, generate_text(n, 12)) for n in range(400)])
    )
    labels_df = create_small_dataframe(
        spark, [(n, n % 2) for n in range(400)], "doc_id long, quality int"
    )
    assert 80 <= fit_quality_model(features_df, labels_df, max_examples=100) <= 100


def test_pairwise_interaction_term_learns_xor():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)

    def accuracy(model):
        return np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:])

    interaction_model = fit_additive_model(
        features[:3000], labels[:3000], BoostingConfig(pairs=1)
    )
    assert [term for term in interaction_model.tables if len(term) == 2] == [(1, 3)]
    assert accuracy(interaction_model) > 0.95
    assert (
        accuracy(
            fit_additive_model(features[:3000], labels[:3000], BoostingConfig(pairs=0))
        )
        < 0.6
    )
