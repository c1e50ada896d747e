"""Command-line interface. Exits with status 1 if quality checks fail a build or test, so a scheduler can react."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfall.learning.scoring import score_months
from tallyfall.plans.build import build
from tallyfall.plans.catalog import MODELS, STAGING_MODELS
from tallyfall.plans.quality import QualityReport, check_models
from tallyfall.plans.refresh import RefreshedWarehouse, open_warehouse
from tallyfall.plans.review import ANALYSES, run_review
from tallyfall.plans.warehouse import Warehouse
from tallyfall.queries.defaults import open_models
from tallyfall.queries.listing import all_queries
from tallyfall.session import create_session
from tallyfall.sources.raw import ParquetSources


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyfall").setLevel(logging.INFO)
    return options.command(options)


def _cmd_list(options: argparse.Namespace) -> int:
    for name, query in all_queries().items():
        print(f"{name:34}{query.__doc__.splitlines()[0]}")
    return 0


def _cmd_build(options: argparse.Namespace) -> int:
    spark = _get_or_create_session()
    report = build(
        ParquetSources(spark, options.source_dir),
        Warehouse(spark, options.warehouse_dir),
        options.as_of,
        targets=options.select,
        max_failure_pct=options.max_failure_pct,
        resume=options.resume,
    )
    for result in report.quality.failed:
        print("BLOCKED" if result in report.blocking else "FAILED ", result)
    return 0 if report.succeeded else 1


def _cmd_refresh(options: argparse.Namespace) -> int:
    spark = _get_or_create_session()
    warehouse = RefreshedWarehouse(spark, options.warehouse_dir)
    _print_checks(
        warehouse.refresh(
            ParquetSources(spark, options.source_dir),
            options.as_of,
            options.loaded_before,
        )
    )
    return 0


def _cmd_test(options: argparse.Namespace) -> int:
    spark = _get_or_create_session()
    models = open_models(spark, options.source_dir)
    report = check_models(
        spark, open_warehouse(spark, options.warehouse_dir).attach(models)
    )
    _print_checks(report)
    return 0 if report.passed else 1


def _cmd_sql(options: argparse.Namespace) -> int:
    spark = _get_or_create_session()
    models = open_models(spark, options.source_dir)
    for spec in STAGING_MODELS:
        models.get(spec.name).createOrReplaceTempView(spec.name)
    open_warehouse(spark, options.warehouse_dir).register()
    return _output_result(spark.sql(options.statement), options)


def _cmd_review(options: argparse.Namespace) -> int:
    warehouse = open_warehouse(_get_or_create_session(), options.warehouse_dir)
    return _output_result(
        run_review(warehouse, options.output_dir, options.select), options
    )


def _cmd_score(options: argparse.Namespace) -> int:
    warehouse = open_warehouse(_get_or_create_session(), options.warehouse_dir)
    months = options.months or [options.as_of]
    return _output_result(
        score_months(
            options.model_dir, warehouse, options.as_of, months, options.output_dir
        ),
        options,
    )


def _cmd_run(options: argparse.Namespace) -> int:
    query = all_queries()[options.query]
    kwargs = {
        name: value
        for name in ("as_of", "output_dir", "warehouse_dir")
        if (value := getattr(options, name))
    }
    try:
        inspect.signature(query).bind(None, options.source_dir, **kwargs)
    except TypeError as exc:
        raise SystemExit(f"{options.query}: {exc}") from None
    return _output_result(
        query(_get_or_create_session(), options.source_dir, **kwargs), options
    )


def _print_checks(report: QualityReport) -> None:
    for result in report.failed:
        print("FAILED ", result)
    print(
        f"{len(report.results) - len(report.failed)} of {len(report.results)} checks passed"
    )


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=40)
    return 0


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or create_session()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyfall", description="Subscription analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _cmd_list, "name and describe the queries")
    build_parser = add_command("build", _cmd_build, "build and check the warehouse")
    refresh_parser = add_command(
        "refresh", _cmd_refresh, "carry newly loaded rows through the warehouse"
    )
    test_parser = add_command(
        "test", _cmd_test, "check a built warehouse without changing it"
    )
    sql_parser = add_command("sql", _cmd_sql, "run SQL on a built warehouse")
    review_parser = add_command(
        "review", _cmd_review, "store the churn analyses of a built warehouse"
    )
    score_parser = add_command(
        "score", _cmd_score, "rank accounts by churn risk with a stored model"
    )
    run_parser = add_command("run", _cmd_run, "run one query")

    run_parser.add_argument("query", choices=all_queries(), metavar="query")
    score_parser.add_argument("model_dir", help="folder of the stored churn model")
    for subparser in (
        build_parser,
        refresh_parser,
        test_parser,
        sql_parser,
        run_parser,
    ):
        subparser.add_argument("source_dir", help="folder of the raw Parquet tables")
    for subparser in (
        build_parser,
        refresh_parser,
        test_parser,
        sql_parser,
        review_parser,
        score_parser,
    ):
        subparser.add_argument("warehouse_dir", help="folder of the built tables")
    for subparser in (review_parser, score_parser):
        subparser.add_argument("output_dir", help="where the results are kept")
    sql_parser.add_argument("statement")

    for subparser in (build_parser, refresh_parser, score_parser, run_parser):
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            required=subparser is not run_parser,
            help="the reporting date",
        )
    build_parser.add_argument(
        "--select", nargs="+", choices=MODELS, default=MODELS, metavar="MODEL"
    )
    build_parser.add_argument(
        "--max-failure-pct",
        type=float,
        help="skip what follows a model that fails more often",
    )
    build_parser.add_argument(
        "--resume", action="store_true", help="keep tables built from the same inputs"
    )
    refresh_parser.add_argument(
        "--loaded-before",
        type=date.fromisoformat,
        help="leave later loads to the next refresh",
    )
    review_parser.add_argument(
        "--select", nargs="+", choices=ANALYSES, default=ANALYSES, metavar="ANALYSIS"
    )
    score_parser.add_argument(
        "--months",
        nargs="+",
        type=date.fromisoformat,
        metavar="DAY",
        help="a day of each month",
    )
    run_parser.add_argument("--output-dir", help="where the query keeps its tables")
    run_parser.add_argument(
        "--warehouse-dir", help="read the tables built here instead of the raw ones"
    )
    for subparser in (sql_parser, review_parser, score_parser, run_parser):
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print otherwise",
        )
    return parser
