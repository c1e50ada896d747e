"""Evaluate ML models on holdout data or against reference implementations. Feedback texts are synthetic."""

import re
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, isnull

from tallyfall.functions.dates import month_start
from tallyfall.functions.frames import create_small_dataframe
from tallyfall.learning.features import (
    FEATURES_BY_CAUSE,
    FEATURES,
    build_account_features,
)
from tallyfall.learning.feedback import REASONS, predict_churn_reasons
from tallyfall.learning.forecast import backtest
from tallyfall.learning.logistic import LogisticModel
from tallyfall.learning.propensity import explain_risk
from tallyfall.learning.segments import risk_segments
from tallyfall.learning.themes import NO_THEME, feedback_themes
from tallyfall.operators.health import SCORE_COMPONENTS
from tallyfall.queries import predictions
from tallyfall.queries.definitions import load_sql_definition
from tallyfall.sources.tables import Table
from tests.builders import (
    assert_same_rows,
    churn,
    make_source_df,
    make_models,
    subscription,
    values,
)
from tests.duck import assert_matches_sql, connect
from tests.messy import generate_messy_tables

HOLDOUT_SQL = f"({load_sql_definition('paying_months')}) WHERE report_month BETWEEN '2025-01-01' AND '2025-10-01'"


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


def assert_prediction_quality(
    labels: pd.Series, probabilities: pd.Series, min_auc: float
) -> None:
    positives = labels.sum()
    negatives = (~labels).sum()
    auc = (
        (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )
    assert auc >= min_auc
    assert probabilities.between(0, 1).all()
    assert 0.5 < probabilities.mean() / labels.mean() < 2


@pytest.mark.parametrize("size, min_area", [("small", 0.60), ("large", 0.66)])
def test_churn_model_generalizes_to_holdout_months(spark, request, size, min_area):
    source_dir = request.getfixturevalue(size)
    scored_df = predictions.churn_prediction(spark, source_dir)
    labels_sql = f"SELECT account_id, report_month, (next_movement = 'churn') IS TRUE AS churned_next_month FROM {HOLDOUT_SQL}"
    assert_matches_sql(scored_df.drop("churn_probability"), labels_sql, source_dir)
    scored_pdf = scored_df.toPandas()
    assert_prediction_quality(
        scored_pdf["churned_next_month"], scored_pdf["churn_probability"], min_area
    )


def test_stored_churn_model_matches_fitted_model_scores(spark, messy_dir, tmp_path):
    fitted_scores_df = predictions.churn_prediction(
        spark, messy_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(
        predictions.churn_prediction(
            spark, messy_dir, output_dir=str(tmp_path), refit=False
        ),
        fitted_scores_df,
    )


def test_stored_churn_model_scores_later_months(spark, messy_dir, tmp_path):
    predictions.churn_prediction(spark, messy_dir, output_dir=str(tmp_path))
    scoring_kwargs = {"output_dir": str(tmp_path), "as_of": date(2026, 1, 15)}
    scored_df = predictions.churn_prediction(
        spark, messy_dir, refit=False, **scoring_kwargs
    )
    assert values(
        scored_df.select("report_month", isnull("churned_next_month")).distinct()
    ) == [
        ("2025-11-01", False),
        ("2025-12-01", True),
        ("2026-01-01", True),
    ]
    assert_same_rows(
        predictions.score_with_stored_model(spark, messy_dir, **scoring_kwargs).select(
            scored_df.columns
        ),
        scored_df,
    )

    scores_table = Table(spark, tmp_path / "churn_scores")
    original_df = scores_table.read()
    december_df = predictions.score_with_stored_model(
        spark, messy_dir, months=[date(2025, 12, 9)], **scoring_kwargs
    )
    assert_same_rows(december_df, original_df.where("report_month = '2025-12-01'"))
    assert_same_rows(scores_table.read(), original_df)
    assert Table(spark, tmp_path / "models" / "churn").version() == 1


def test_latest_month_scores_are_ranked_and_predictive(spark, large):
    scored_pdf = predictions.score_with_stored_model(spark, large).toPandas()
    for _, month_pdf in scored_pdf.groupby("report_month"):
        sorted_pdf = month_pdf.sort_values(
            ["churn_probability", "account_id"], ascending=[False, True]
        )
        assert sorted_pdf["risk_rank"].tolist() == list(range(1, len(month_pdf) + 1))
    november_pdf = scored_pdf[scored_pdf["report_month"] == date(2025, 11, 1)]
    assert_prediction_quality(
        november_pdf["churned_next_month"].astype(bool),
        november_pdf["churn_probability"],
        0.55,
    )


def test_expansion_model_generalizes_to_holdout_months(spark, small):
    scored_df = predictions.expansion_propensity(spark, small)
    label_expr = "(next_movement = 'expansion') IS TRUE AS expanded_next_month"
    expected_sql = (
        f"SELECT account_id, report_month, health_tier, {label_expr} FROM {HOLDOUT_SQL}"
    )
    assert_matches_sql(scored_df.drop("expansion_probability"), expected_sql, small)
    scored_pdf = scored_df.toPandas()
    assert_prediction_quality(
        scored_pdf["expanded_next_month"], scored_pdf["expansion_probability"], 0.64
    )


def test_features_do_not_leak_future_data(spark):
    def build_features_before_cutoff(tables):
        models = make_models(spark, **tables)
        features_df = build_account_features(
            models.account_monthly_mrr, models.fct_account_health_scorecard
        )
        return features_df.where(col("report_month") < cutoff)

    def is_before_cutoff(day):
        return day is not None and day < cutoff

    cutoff = date(2025, 6, 1)
    tables = generate_messy_tables(seed=8)
    tables["feature_usage"] = list(
        {row["usage_id"]: row for row in tables["feature_usage"]}.values()
    )
    pre_cutoff_tables = {
        "subscriptions": [
            row
            | {
                name: None
                for name in ("start_date", "end_date")
                if not is_before_cutoff(row[name])
            }
            for row in tables["subscriptions"]
        ],
        "feature_usage": [
            row
            for row in tables["feature_usage"]
            if is_before_cutoff(row["usage_date"])
        ],
        "support_tickets": [
            row
            for row in tables["support_tickets"]
            if is_before_cutoff(row["submitted_at"].date())
        ],
    }
    assert_same_rows(
        build_features_before_cutoff(pre_cutoff_tables),
        build_features_before_cutoff(tables),
    )


def test_risk_is_attributed_to_causes_with_positive_contributions(spark):
    weights = dict.fromkeys(FEATURES, 0.0) | {
        "month_events": -1.0,
        "month_errors_per_event": 3.0,
        "month_tickets": 1.0,
    }
    model = LogisticModel(
        0.0, weights, dict.fromkeys(FEATURES, 1.0), observations=10, positives=5
    )
    profiles = {
        "average": {},
        "troubled": {
            "month_events": 0.0,
            "month_errors_per_event": 2.0,
            "month_tickets": 0.0,
        },
    }
    rows = [
        (name, None, None, *(model.means | overrides).values())
        for name, overrides in profiles.items()
    ]
    schema = "account_id string, report_month date, mrr int, " + ", ".join(
        f"{name} double" for name in FEATURES
    )
    explanations_df = explain_risk(create_small_dataframe(spark, rows, schema), model)
    assert values(
        explanations_df,
        "account_id",
        *(f"{cause}_share" for cause in FEATURES_BY_CAUSE),
        "main_cause",
    ) == [
        ("average", 0, 0, 0, "none"),
        ("troubled", 0.25, 0.75, 0, "errors"),
    ]


def test_accounts_with_main_cause_have_higher_churn_risk(spark, small):
    explanations_pdf = predictions.churn_risk_explanations(spark, small).toPandas()
    has_cause = explanations_pdf["main_cause"] != "none"
    assert explanations_pdf["account_id"].is_unique
    assert np.allclose(
        explanations_pdf[[f"{cause}_share" for cause in FEATURES_BY_CAUSE]].sum(axis=1),
        has_cause,
    )
    assert (
        explanations_pdf["churn_probability"][has_cause].mean()
        > explanations_pdf["churn_probability"][~has_cause].mean()
    )


@pytest.mark.parametrize("source", ["small", "messy_dir"])
def test_health_weights_match_newtons_method(spark, request, source):
    source_dir = request.getfixturevalue(source)
    training_sql = f"""
        SELECT 1, {", ".join(SCORE_COMPONENTS)}, (next_movement = 'churn') IS TRUE
        FROM ({load_sql_definition("score_health_rescaled")})
        JOIN ({load_sql_definition("paying_months")}) USING (account_id, report_month)
        WHERE report_month < '2025-11-01'
    """
    rows = np.array(connect(source_dir).sql(training_sql).fetchall(), dtype=float)
    features, labels, penalty, weights = (
        rows[:, :-1],
        rows[:, -1],
        np.diag([0, 1e-4, 1e-4, 1e-4, 1e-4]),
        np.zeros(5),
    )
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probabilities * (1 - probabilities)) @ features / len(
            rows
        ) + penalty
        weights -= np.linalg.solve(
            hessian,
            features.T @ (probabilities - labels) / len(rows) + penalty @ weights,
        )
    objective = (
        -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()
        + weights @ penalty @ weights / 2
    )

    assert predictions.health_weight_fit(spark, source_dir).collect() == [
        (
            term,
            pytest.approx(weight, abs=0.005),
            len(rows),
            pytest.approx(objective, rel=1e-8),
        )
        for term, weight in zip(("intercept", *SCORE_COMPONENTS), weights, strict=True)
    ]


def test_risk_segments_are_compact_converged_and_ordered(spark, small):
    segments_df = predictions.risk_segments(spark, small)
    avg_exprs = ", ".join(
        f"avg({component}) AS {component}" for component in SCORE_COMPONENTS
    )
    expected_sql = f"SELECT account_id, {avg_exprs} FROM ({load_sql_definition('score_health_rescaled')}) GROUP BY ALL"
    assert_matches_sql(segments_df.drop("segment_no"), expected_sql, small)

    segments_pdf = segments_df.toPandas()
    points = segments_pdf[list(SCORE_COMPONENTS)].to_numpy()
    centroids = segments_pdf.groupby("segment_no")[list(SCORE_COMPONENTS)].mean()
    assert list(centroids.sum(axis=1).sort_values().index) == [1, 2, 3, 4, 5]
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(segments_pdf)), segments_pdf["segment_no"] - 1
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert (
        assigned_sq_distances.sum()
        <= 0.42 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("distinct", [1, 4, 5, 6])
def test_segment_count_matches_distinct_profiles_up_to_limit(spark, distinct):
    levels = [0.0] * 200 + [10.0**-power for power in range(0, 2 * distinct - 2, 2)]
    schema = "account_id string, " + ", ".join(
        f"{component} double" for component in SCORE_COMPONENTS
    )
    components_df = create_small_dataframe(
        spark,
        [(str(i), level, 1.0, 0.5, 1.0) for i, level in enumerate(levels)],
        schema,
    )
    assignments = values(
        risk_segments(components_df).select("engagement", "segment_no").distinct()
    )
    segment_numbers = [segment_no for _, segment_no in assignments]
    assert len(assignments) == distinct
    assert segment_numbers == sorted(segment_numbers)
    assert set(segment_numbers) == set(range(1, min(distinct, 5) + 1))


@pytest.mark.parametrize("size, min_accuracy", [("small", 0.60), ("large", 0.72)])
def test_reason_classifier_generalizes_to_holdout_feedback(
    spark, request, size, min_accuracy
):
    reasons_pdf = predictions.churn_reason_from_feedback(
        spark, request.getfixturevalue(size)
    ).toPandas()
    holdout_pdf = reasons_pdf[
        ~reasons_pdf["is_training"] & reasons_pdf["stated_reason"].notna()
    ]
    assert reasons_pdf["churn_event_id"].is_unique
    assert reasons_pdf["predicted_reason"].isin(REASONS).all()
    assert (
        holdout_pdf["predicted_reason"] == holdout_pdf["stated_reason"]
    ).mean() >= min_accuracy


def test_reason_classifier_uses_full_text_in_any_script_and_case(spark):
    training_examples = {
        "far too expensive": " Pricing ",
        "料金が高すぎます": "pricing",
        "nobody ever answers": "support",
        "返事が来ない": "support",
    }
    holdout_examples = {
        "TOO EXPENSIVE": "pricing",
        "高すぎ": "pricing",
        "返事なし": "support",
        "well " * 9000 + "nobody answers": "support",
    }
    events = [
        churn(text, "a", None, reason_code=code, feedback_text=text)
        for text, code in training_examples.items()
    ]
    events += [
        churn(
            text,
            "a",
            None,
            reason_code="budget",
            feedback_text=text,
            loaded_at="2025-01-01 00:00",
        )
        for text in (*holdout_examples, "👎", " \n\u3000", "", None)
    ]
    result_df = predict_churn_reasons(
        make_source_df(spark, "churn_events", events * 2), date(2025, 1, 1)
    )
    predicted = dict(
        values(result_df.where("not is_training"), "churn_event_id", "predicted_reason")
    )
    assert predicted.pop("👎") in ("pricing", "support")
    assert predicted == holdout_examples


def test_reason_classifier_learns_rare_language_despite_large_vocabulary(spark):
    common_texts = [
        " ".join(f"w{i}" for i in range(start, start + 30_000)) for start in (0, 30_000)
    ]
    training_examples = [
        *((text, "pricing") for text in common_texts * 2),
        ("enginn svarar", "support"),
        ("of dýrt", "budget"),
    ]
    events = [
        churn(str(i), "a", None, feedback_text=text, reason_code=code)
        for i, (text, code) in enumerate(training_examples)
    ]
    events.append(churn("asked", "a", None, feedback_text="Enginn svarar okkur"))
    result_df = predict_churn_reasons(
        make_source_df(spark, "churn_events", events), date(2025, 1, 1)
    )
    assert values(result_df.where("not is_training"), "predicted_reason") == ["support"]


def test_groups_free_text_feedback_into_themes_and_attributes_lost_mrr(spark):
    price_feedback = [
        "The price is too high for a small team.",
        "Your prices went up again this year",
        "Too expensive compared with what we actually use.",
        "We cannot justify the cost at this price.",
        "Pricing per seat makes it expensive as we grow.",
        "Honestly, the new price was a shock. Sent from my phone",
        "It costs more than our budget allows.",
        "Found a cheaper tool at half the price.",
        "The renewal was far too expensive.",
        "Cost is the only reason we are leaving.",
    ]
    support_feedback = [
        "Support never answered our questions.",
        "We waited two weeks for support to reply.",
        "Your support team was rude.",
        "No support on weekends, which is when we work.",
        "Support closed our tickets without solving anything. Sent from my phone",
        "I could not reach a human in support.",
        "Slow replies from support made us give up.",
        "The support staff did not know the product.",
        "Every ticket to support got a canned answer.",
        "Poor support during onboarding.",
    ]
    lost_mrr_by_text = {
        **dict.fromkeys(price_feedback, 100),
        **dict.fromkeys(support_feedback, 10),
        "👎": 1,
    }
    models = make_models(
        spark,
        subscriptions=[
            subscription("stays", "stays", "2024-01-01"),
            *(
                subscription(text, text, "2024-01-01", "2024-03-05", amount)
                for text, amount in lost_mrr_by_text.items()
            ),
        ],
        churn_events=[
            churn(text, text, "2024-03-05", feedback_text=text)
            for text in lost_mrr_by_text
        ]
        * 2,
    )
    themes = values(
        feedback_themes(models.stg_churn_events, models.mrr_movements),
        "theme",
        "event_count",
        "lost_mrr",
    )
    assert [
        (theme.split(", ")[0], event_count, lost_mrr)
        for theme, event_count, lost_mrr in themes
    ] == [
        (NO_THEME, 1, 1),
        ("price", 10, 1000),
        ("support", 10, 100),
    ]


def test_sample_theme_labels_use_whole_words(spark, small):
    themes_df = predictions.feedback_themes(spark, small)
    with connect(small) as connection:
        feedback = connection.sql(
            "SELECT string_agg(lower(feedback_text), ' ') FROM churn_events"
        ).fetchall()[0][0]
    for word in {
        word
        for theme in values(themes_df, "theme")
        if theme != NO_THEME
        for word in theme.split(", ")
    }:
        assert re.search(rf"(?<![a-z]){re.escape(word)}(?![a-z])", feedback)
    lost_mrr_sql = f"""
        SELECT -sum(mrr_change) AS lost_mrr FROM ({load_sql_definition("mrr_movements")}) SEMI JOIN (
            SELECT account_id, date_trunc('month', churn_date) AS report_month
            FROM churn_events WHERE regexp_matches(feedback_text, '\\S')
        ) USING (account_id, report_month)
        WHERE mrr_change < 0
    """
    with connect(small) as connection:
        assert sum(values(themes_df, "lost_mrr")) == pytest.approx(
            float(connection.sql(lost_mrr_sql).fetchall()[0][0]), abs=0.1
        )


@pytest.mark.parametrize("size, max_error", [("small", 0.15), ("large", 0.065)])
def test_forecast_error_is_within_tolerance(spark, request, size, max_error):
    source_dir = request.getfixturevalue(size)
    forecast_df = predictions.mrr_forecast(spark, source_dir)
    actuals_sql = f"""
        SELECT ifnull(industry, 'unknown') AS industry, month::DATE AS report_month,
            sum(if(paid.report_month = month, mrr, 0)) AS actual_mrr
        FROM (
            SELECT *, unnest(range(DATE '2025-06-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS month
            FROM ({load_sql_definition("account_monthly_mrr")}) LEFT JOIN accounts USING (account_id)
        ) paid
        GROUP BY 1, 2
        HAVING bool_or(paid.report_month = '2025-05-01')
    """
    assert_matches_sql(forecast_df.drop("forecast_mrr"), actuals_sql, source_dir)
    assert (
        forecast_df.selectExpr(
            "sum(abs(forecast_mrr - actual_mrr)) / sum(actual_mrr)"
        ).head()[0]
        <= max_error
    )


def test_backtest_extrapolates_linear_trend_and_ignores_future_data(spark):
    origin = date(2025, 5, 1)
    series = [
        ("steady", month_start(origin, -lag), 1000 - 10 * lag) for lag in range(30)
    ]
    series += [("steady", date(2025, 6, 1), 5), ("newcomer", date(2025, 6, 1), 9999)]
    forecast_df = backtest(
        create_small_dataframe(
            spark, series, "industry string, report_month date, mrr int"
        ),
        origin,
        2,
    )
    assert values(forecast_df) == [
        ("steady", "2025-06-01", 5, pytest.approx(1010)),
        ("steady", "2025-07-01", 0, pytest.approx(1020)),
    ]
