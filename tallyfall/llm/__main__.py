"""CLI for the corpus operators: ``python -m tallyfall.llm <query> <corpus_dir> <result_dir>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyfall.llm import queries
from tallyfall.session import create_session

QUERIES = (
    queries.quality_rules,
    queries.quality_scores,
    queries.personal_data,
    queries.line_dedup,
    queries.simhash_groups,
    queries.substring_dedup,
    queries.decontamination,
    queries.token_counts,
    queries.sentencepiece,
    queries.token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tallyfall.llm", description="Prepare a training corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "corpus_dir",
            help="folder of documents.parquet, and of benchmark and labels if needed",
        )
        subparser.add_argument("result_dir", help="new folder for the result")
        if query is queries.token_files:
            subparser.add_argument("output_dir", help="new folder for the token files")
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    result_dir = options.pop("result_dir")
    query(SparkSession.getActiveSession() or create_session(), **options).write.parquet(
        result_dir
    )


if __name__ == "__main__":
    main()
