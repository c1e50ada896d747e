"""Tests for building training and scoring examples."""

from datetime import date

from tallyfall.learning.features import (
    build_account_features,
    build_labelled_features,
    with_label,
)
from tallyfall.learning.scoring import build_churn_examples
from tallyfall.queries.defaults import open_models
from tests.builders import assert_same_rows
from tests.plans import plan_text


def test_features_are_computed_after_last_shuffle(shuffling_spark, messy_dir):
    plan = plan_text(
        build_churn_examples(
            open_models(shuffling_spark, messy_dir), [date(2025, 6, 1)]
        )
    )
    assert plan.index("LOG1P") < plan.index("Exchange")


def test_labelling_before_computing_features_gives_same_examples(spark, messy_dir):
    models = open_models(spark, messy_dir)
    inputs = (models.account_monthly_mrr, models.fct_account_health_scorecard)
    outcome = (models.mrr_movements, "churn")
    assert_same_rows(
        build_labelled_features(*inputs, *outcome),
        with_label(build_account_features(*inputs), *outcome),
    )
