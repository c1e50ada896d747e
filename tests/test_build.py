"""Tests for building and validating the warehouse and resuming interrupted builds, mostly through the CLI."""

import shutil
from datetime import date

import pytest

from tallyfall.cli import main
from tallyfall.operators import quarantine
from tallyfall.plans import build as building
from tallyfall.plans.build import FAILED, PASSED, SKIPPED, build
from tallyfall.plans.catalog import BUILD_STAGES, MODELS, STAGING_MODELS
from tallyfall.plans.inventory import describe_sql_names
from tallyfall.plans.review import run_review
from tallyfall.plans.warehouse import Warehouse
from tallyfall.queries import churn, quality
from tallyfall.queries import warehouse as warehouse_queries
from tallyfall.queries.defaults import open_models
from tallyfall.sources.raw import ParquetSources
from tallyfall.sources.tables import Table, TableNotFoundError
from tests import example
from tests.builders import (
    assert_same_rows,
    make_models,
    subscription,
    ticket,
    values,
    write_sources,
)
from tests.faults import stop_before_commit_of
from tests.plans import recording_writes

TABLES = [name for name, spec in MODELS.items() if spec.materialization == "table"]
SCORECARD = "fct_account_health_scorecard"


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("example"), **example.TABLES)


@pytest.fixture(scope="module")
def flawed_sources(tmp_path_factory):
    tickets = [
        *example.TABLES["support_tickets"],
        ticket("tkt5", None, "2024-05-01 12:00"),
    ]
    return write_sources(
        tmp_path_factory.mktemp("flawed"),
        **{**example.TABLES, "support_tickets": tickets},
    )


@pytest.fixture(scope="module")
def built(spark, sources, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    assert (
        main(
            [
                "build",
                sources,
                root,
                "--as-of",
                str(example.AS_OF),
                "--max-failure-pct",
                "0",
            ]
        )
        == 0
    )
    return Warehouse(spark, root)


def test_build_stages_are_topologically_ordered():
    seen = set()
    for stage in BUILD_STAGES:
        assert all(seen.issuperset(spec.parents) for spec in stage)
        seen.update(spec.name for spec in stage)


def test_clean_data_passes_all_checks(built):
    assert values(built.check_results().read(), "status") == ["pass"] * 49


def test_stored_tables_are_tested_without_being_rebuilt(
    built, sources, flawed_sources, capsys
):
    assert main(["test", flawed_sources, built.root]) == 1
    assert (
        "stg_support_tickets not_null:account_id: 1 failure(s) in 5 rows\n48 of 49"
        in capsys.readouterr().out
    )
    assert [built.table(name).version() for name in TABLES] == [1] * 10


def test_quality_report_detects_duplicates_in_stored_table(
    spark, sources, built, tmp_path
):
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(built.root, tmp_path / "copy"))
    )
    warehouse_copy.table("dim_accounts").append(
        warehouse_copy.table("dim_accounts").read()
    )
    report = quality.quality_report(spark, sources, warehouse_dir=warehouse_copy.root)
    assert values(report.filter("status = 'fail'")) == [
        ("dim_accounts", "unique", "account_id", 5, "fail")
    ]


def test_views_and_tables_can_be_joined_in_sql(built, sources, tmp_path, spark):
    statement = f"""
        select industry, health_score, ending_mrr
        from analytics_transform.{SCORECARD}
        join analytics_reporting.reporting_mrr_summary using (report_month)
        join stg_accounts using (account_id)
        where report_month = '2024-03-01'
    """
    assert (
        main(
            ["sql", sources, built.root, statement, "--save", str(tmp_path / "result")]
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "result"))) == [
        ("FinTech", 0.31, 150)
    ]


def test_empty_table_is_registered_with_its_schema(spark, empty_dir, tmp_path):
    spine = warehouse_queries.monthly_subscription_spine(
        spark, empty_dir, output_dir=str(tmp_path)
    )
    Warehouse(spark, str(tmp_path), sql_prefix="blank").register()
    assert_same_rows(spark.table("blank_transform.monthly_subscription_spine"), spine)


def test_query_runs_from_cli(spark, sources, capsys):
    assert main(["run", "monthly_ending_mrr", sources, "--as-of", "2024-06-15"]) == 0
    assert "350.00" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="as_of"):
        main(["run", "stg_accounts", sources, "--as-of", "2024-06-15"])


def test_failed_check_skips_downstream_models(spark, sources, flawed_sources, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    bad_sources = ParquetSources(spark, flawed_sources)
    build(
        ParquetSources(spark, sources),
        warehouse,
        example.AS_OF,
        targets=["fct_support_tickets"],
    )
    report = build(
        bad_sources, warehouse, example.AS_OF, targets=[SCORECARD], max_failure_pct=19.9
    )

    model_names = (
        "stg_support_tickets",
        "fct_support_tickets",
        "fct_feature_usage",
        SCORECARD,
    )
    assert [report.outcomes[name].status for name in model_names] == [
        FAILED,
        SKIPPED,
        PASSED,
        SKIPPED,
    ]
    assert not report.succeeded
    assert [result.check.label for result in report.blocking] == ["not_null:account_id"]
    assert spark.table("stg_support_tickets").count() == 5
    assert warehouse.table("fct_support_tickets").read().count() == 4

    lenient_report = build(
        bad_sources,
        warehouse,
        example.AS_OF,
        targets=["fct_support_tickets"],
        max_failure_pct=20,
    )
    assert lenient_report.succeeded
    assert not lenient_report.quality.passed


def test_interrupted_build_resumes_without_rebuilding_committed_tables(
    spark, sources, built, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    with stop_before_commit_of(SCORECARD):
        warehouse_queries.resume_build(
            spark, sources, output_dir=warehouse.root, as_of=example.AS_OF
        )
    assert not warehouse.table(SCORECARD).exists()

    result = warehouse_queries.resume_build(
        spark, sources, output_dir=warehouse.root, as_of=example.AS_OF
    )
    second_run_tables = values(result.filter("written_in_run = 2"), "model_name")
    assert second_run_tables == sorted(
        [SCORECARD, *(name for name in TABLES if name.startswith("reporting"))]
    )
    for name in TABLES:
        assert warehouse.table(name).version() == 1
        assert_same_rows(warehouse.table(name).read(), built.table(name).read())


def test_resume_rebuilds_tables_when_inputs_or_as_of_date_change(spark, tmp_path):
    def build_and_get_write_run(as_of):
        warehouse = Warehouse(spark, str(tmp_path / "out"))
        report = build(
            ParquetSources(spark, sources),
            warehouse,
            as_of,
            targets=["fct_support_tickets"],
            resume=True,
        )
        return report.outcomes["fct_support_tickets"].written_in_run

    sources = write_sources(tmp_path / "in", **example.TABLES)
    assert [
        build_and_get_write_run(day)
        for day in (example.AS_OF, example.AS_OF, date(2024, 7, 1))
    ] == [1, 1, 3]
    write_sources(tmp_path / "in", **{**example.TABLES, "support_tickets": []})
    assert build_and_get_write_run(date(2024, 7, 1)) == 4


def test_union_of_clean_and_quarantined_rows_matches_staging_view(
    spark, messy_dir, sources, tmp_path
):
    assert quality.quarantine_bad_rows(
        spark, sources, output_dir=str(tmp_path)
    ).isEmpty()
    quality.quarantine_bad_rows(spark, messy_dir, output_dir=str(tmp_path))
    for spec in STAGING_MODELS:
        clean, quarantined = (
            Table(spark, tmp_path / subdir / spec.name).read()
            for subdir in ("clean", "quarantine")
        )
        assert_same_rows(
            clean.union(quarantined.drop("failed_checks")),
            open_models(spark, messy_dir).get(spec.name),
        )
        assert clean.count() == clean.select(clean[0]).distinct().count()


def test_quarantine_keeps_exactly_one_row_per_duplicate_key(spark):
    models = make_models(
        spark,
        support_tickets=[
            ticket("t", "a", "2024-01-01 09:00", hours) for hours in (1, 2, 2, 3)
        ],
    )
    view = models.stg_support_tickets
    invalid_df = quarantine.find_invalid_rows(
        view, MODELS["stg_support_tickets"].checks, models.get
    )
    assert values(
        quarantine.get_clean_rows(view, invalid_df), "resolution_time_hours"
    ) == [1]
    assert values(
        quarantine.get_quarantined_rows(invalid_df), "resolution_time_hours"
    ) == [2, 2, 3]


def test_overwrites_only_selected_usage_month(spark, sources, empty_dir, tmp_path):
    warehouse_queries.cluster_usage_by_date(spark, sources, output_dir=str(tmp_path))
    monthly_usage = warehouse_queries.cluster_usage_by_date(
        spark, empty_dir, output_dir=str(tmp_path), only_month=date(2024, 2, 9)
    )
    assert values(monthly_usage, "usage_month", "total_usage_count") == [
        ("2024-01-01", 49),
        ("2024-03-01", 20),
    ]


def test_resume_skips_checks_for_completed_models(
    spark, sources, tmp_path, monkeypatch
):
    def build_with_resume():
        warehouse = Warehouse(spark, str(tmp_path), sql_prefix=None)
        return build(
            ParquetSources(spark, sources),
            warehouse,
            example.AS_OF,
            targets=["dim_accounts"],
            resume=True,
        )

    first_report = build_with_resume()
    monkeypatch.delattr(building, "check_model")
    assert build_with_resume().quality == first_report.quality


def test_sql_catalog_is_updated_after_each_table_commit(spark, sources, tmp_path):
    def get_table_stats(prefix):
        inventory = describe_sql_names(Warehouse(spark, warehouse.root, prefix))
        return {name.partition(".")[2]: stats for name, *stats in values(inventory)}

    warehouse = Warehouse(spark, str(tmp_path / "out"), sql_prefix="served")
    build(ParquetSources(spark, sources), warehouse, example.AS_OF, check_kinds=())
    initial_stats = get_table_stats("served")
    updated_tables = {
        **example.TABLES,
        "subscriptions": [subscription("only", "acc1", "2024-05-01", mrr_amount=7)],
    }
    updated_sources = ParquetSources(
        spark, write_sources(tmp_path / "in", **updated_tables)
    )
    with stop_before_commit_of("reporting_mrr_summary"):
        build(updated_sources, warehouse, example.AS_OF, check_kinds=())
    partial_stats = get_table_stats("served")
    assert partial_stats["stg_subscriptions"] == [1, 7, None]
    assert partial_stats["monthly_subscription_spine"] == [2, 14, "2024-06-01"]
    assert (
        partial_stats["reporting_mrr_summary"] == initial_stats["reporting_mrr_summary"]
    )

    build(updated_sources, warehouse, example.AS_OF, check_kinds=(), resume=True)
    for name in TABLES:
        for folder in warehouse.table(name).unused_folders():
            shutil.rmtree(folder)
    Warehouse(spark, warehouse.root, sql_prefix="later").register()
    assert (
        get_table_stats("served")
        == get_table_stats("later")
        == {**partial_stats, "reporting_mrr_summary": [1, 7, "2024-05-01"]}
    )
    for spec in STAGING_MODELS:
        assert_same_rows(
            spark.table(warehouse.sql_name(spec.name)), spark.table(spec.name)
        )


@pytest.mark.parametrize(
    "query", [churn.churn_root_cause, churn.churn_reason_breakdown]
)
def test_warehouse_analyses_do_not_require_source_data(spark, sources, built, query):
    assert_same_rows(
        query(spark, "no/such/folder", warehouse_dir=built.root), query(spark, sources)
    )


def test_review_overwrites_its_tables_and_requires_built_warehouse(
    spark, built, tmp_path
):
    for _ in range(2):
        assert (
            main(["review", built.root, str(tmp_path), "--select", "churn_drivers"])
            == 0
        )
    assert values(
        Table(spark, tmp_path / "churn_drivers").read(), "churn_event_id"
    ) == ["chn1", "chn2", "chn4"]
    assert (
        main(["run", "early_warning", "no/such/folder", "--warehouse-dir", built.root])
        == 0
    )
    with pytest.raises(TableNotFoundError):
        run_review(Warehouse(spark, str(tmp_path / "nothing")), str(tmp_path))


def test_scoring_requires_trained_model(built, tmp_path):
    with pytest.raises(TableNotFoundError, match="no-model"):
        main(
            [
                "score",
                str(tmp_path / "no-model"),
                built.root,
                str(tmp_path),
                "--as-of",
                "2024-06-15",
            ]
        )


def test_pending_checks_do_not_repeat_usage_deduplication_on_resume(
    spark, sources, tmp_path
):
    build_args = (
        ParquetSources(spark, sources),
        Warehouse(spark, str(tmp_path), sql_prefix=None),
        example.AS_OF,
    )
    with stop_before_commit_of(SCORECARD):
        build(*build_args, targets=[SCORECARD], resume=True)
    with recording_writes(spark) as recorded_plans:
        outcomes = build(*build_args, targets=[SCORECARD], resume=True).outcomes
    assert (
        outcomes["stg_feature_usage"].row_count
        == outcomes["fct_feature_usage"].row_count
        > 0
    )
    assert "counts" not in [
        target
        for target, plan in recorded_plans
        if "WindowGroupLimit [usage_id" in plan
    ]
