"""Validate queries against their SQL definitions, covering sample data, messy data and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyfall.queries.definitions import load_sql_definition
from tallyfall.queries.listing import all_queries
from tests.duck import assert_matches_sql
from tests.plans import plan_text, recording_writes, find_slow_operators

# resume_build requires an existing warehouse, so the build tests cover it instead.
QUERIES = {
    name: query for name, query in all_queries().items() if name != "resume_build"
}

# Expected row counts for queries that return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "build_all_models": 15,
    "build_gated_by_checks": 30,
    "check_no_negative_mrr": 2,
    "health_churn_correlation": 24,
    "publish_staging_views": 51,
    "quality_report": 49,
    "source_freshness": 5,
}

# Queries with no reference SQL for their result. Each has dedicated tests.
QUERIES_WITHOUT_SQL = {
    "load_csv_sources",
    "csv_to_mrr_summary",
    "approx_active_accounts",
    "approx_health_percentiles",
    "approx_heavy_subscriptions",
    "churn_prediction",
    "churn_reason_from_feedback",
    "churn_risk_explanations",
    "expansion_propensity",
    "feedback_themes",
    "health_weight_fit",
    "mrr_forecast",
    "refresh_warehouse",
    "risk_segments",
    "score_with_stored_model",
}


@pytest.fixture(scope="module")
def runs(request, spark, shuffling_spark, data_dir, messy_dir, empty_dir):
    """Run the selected queries concurrently, since a single query on such small tables leaves most cores idle."""

    def run_query(name, session, source_dir):
        result_df = QUERIES[name](session, source_dir)
        if source_dir == empty_dir:
            assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
        elif name not in QUERIES_WITHOUT_SQL:
            assert_matches_sql(result_df, load_sql_definition(name), source_dir)
        else:
            result_df.collect()
        return result_df

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (spark, str(data_dir / "sf0.001")),
        (shuffling_spark, messy_dir),
        (spark, empty_dir),
    ]
    with recording_writes(shuffling_spark) as writes, ThreadPoolExecutor(
        max_workers=8
    ) as pool:
        yield {
            name: [pool.submit(run_query, name, *case) for case in cases]
            for name in selected_names
        }
        pool.shutdown(cancel_futures=True)
    assert not {
        target: slow_operators
        for target, plan in writes
        if (slow_operators := find_slow_operators(plan))
    }


@pytest.mark.parametrize("name", QUERIES)
def test_query(name, runs):
    sample_result_df, messy_result_df, empty_result_df = (
        future.result() for future in runs[name]
    )
    assert sample_result_df.dtypes == messy_result_df.dtypes == empty_result_df.dtypes
    assert not find_slow_operators(plan_text(messy_result_df))
