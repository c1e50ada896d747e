"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 1})
    for path in Path(source_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(df: DataFrame, query: str, source_dir: str) -> None:
    """Assert that columns and rows match the query result, ignoring row order. Only doubles use a tolerance."""
    with connect(source_dir) as connection:
        relation = connection.sql(query)
        columns = relation.columns
        expected = relation.fetchall()
    assert df.columns == columns
    double_mask = [dtype == "double" for _, dtype in df.dtypes]

    def sort_key(row: tuple) -> list:
        return [
            (value is None, value)
            for value, is_double in zip(row, double_mask, strict=True)
            if not is_double
        ]

    def to_approx_row(row: tuple) -> tuple:
        pairs = zip(row, double_mask, strict=True)
        return tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if is_double and value is not None
                else value
            )
            for value, is_double in pairs
        )

    actual = sorted(map(tuple, df.collect()), key=sort_key)
    assert actual == [
        to_approx_row(row) for row in sorted(expected, key=sort_key)
    ], source_dir
