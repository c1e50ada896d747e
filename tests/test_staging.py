"""Tests that all variants of the usage staging view return the same rows and avoid unnecessary shuffles."""

import re

from tallyfall.functions.repeats import split_duplicate_candidates
from tallyfall.operators.staging import STAGING_VIEWS
from tallyfall.plans.build import build
from tallyfall.plans.warehouse import Warehouse
from tallyfall.sources.raw import ParquetSources
from tests import example
from tests.builders import assert_same_rows, usage, values, write_sources
from tests.plans import plan_text, recording_writes

USAGE_VIEW = STAGING_VIEWS["stg_feature_usage"]
USAGE_RECORDS = [
    usage("single", "s", None),
    usage("copied", "s", "2024-01-01"),
    usage("copied", "s", "2024-01-01"),
    usage("corrected", "s", None),
    usage("corrected", "s", "2024-01-01"),
    usage("corrected", None, "2024-02-01"),
    usage("corrected", "t", "2024-02-01", None),
    usage(None, "s", "2024-01-01"),
    usage(None, "t", "1960-01-01"),
]


def test_optimized_and_sql_views_match_base_view(spark, messy_dir, tmp_path):
    for source_dir in (messy_dir, write_sources(tmp_path, feature_usage=USAGE_RECORDS)):
        sources = ParquetSources(spark, source_dir)
        raw_df = sources.read("feature_usage")
        assert_same_rows(USAGE_VIEW.settled(raw_df), USAGE_VIEW.of(raw_df))
        assert_same_rows(
            spark.sql(USAGE_VIEW.as_sql(sources.as_sql("feature_usage"))),
            USAGE_VIEW.of(raw_df),
        )


def test_duplicate_keys_are_never_classified_as_unique(spark):
    unique_df, candidates_df = split_duplicate_candidates(
        spark.range(200_000).union(spark.range(50_000)), "id"
    )
    assert unique_df.filter("id < 50000").isEmpty()
    assert unique_df.count() + candidates_df.count() == 250_000
    assert candidates_df.count() < 101_000


def test_build_ranks_and_materializes_only_duplicate_keys(shuffling_spark, tmp_path):
    sources = ParquetSources(
        shuffling_spark, write_sources(tmp_path / "in", feature_usage=USAGE_RECORDS)
    )
    warehouse = Warehouse(shuffling_spark, str(tmp_path / "out"), sql_prefix=None)
    with recording_writes(shuffling_spark) as writes:
        build(
            sources,
            warehouse,
            example.AS_OF,
            targets=["fct_feature_usage"],
            check_kinds=(),
        )
    [deduplicated_path] = [
        target for target, plan in writes if "WindowGroupLimit [usage_id" in plan
    ]
    assert values(shuffling_spark.read.parquet(deduplicated_path), "usage_id") == [
        "copied",
        "corrected",
        None,
    ]
    assert values(warehouse.read("fct_feature_usage"), "usage_id") == [
        "copied",
        "corrected",
        "single",
        None,
    ]


def test_sql_view_count_scans_only_id_column(spark, messy_dir):
    view_sql = USAGE_VIEW.as_sql(
        ParquetSources(spark, messy_dir).as_sql("feature_usage")
    )
    plan = plan_text(spark.sql(f"select count(*) from ({view_sql})"))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == ["usage_id:string"]
