"""Tests that the churn review analyses reuse shared intermediate results."""

import re

from tallyfall.plans.build import build
from tallyfall.plans.review import run_review
from tallyfall.plans.warehouse import Warehouse
from tallyfall.sources.raw import ParquetSources
from tests import example
from tests.builders import write_sources
from tests.plans import recording_writes


def test_root_causes_and_mrr_changes_are_computed_once(spark, tmp_path):
    def count_matching_writes(pattern, *analyses):
        with recording_writes(spark) as writes:
            run_review(warehouse, str(tmp_path / "review"), analyses)
        return len([target for target, plan in writes if re.search(pattern, plan)])

    sources = ParquetSources(spark, write_sources(tmp_path / "in", **example.TABLES))
    warehouse = Warehouse(spark, str(tmp_path / "out"), sql_prefix=None)
    build(sources, warehouse, example.AS_OF, check_kinds=())
    assert (
        count_matching_writes(
            "fct_account_health_scorecard", "churn_root_cause", "churn_drivers"
        )
        == 1
    )
    assert (
        count_matching_writes(
            "fct_subscriptions",
            "early_warning",
            "contraction_insights",
            "expansion_validation",
        )
        == 1
    )
