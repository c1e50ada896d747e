"""Helpers for inspecting the physical plans of a job's writes and counts, as well as the DataFrames it returns."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def plan_text(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def find_slow_operators(plan: str) -> list[str]:
    return [operator for operator in SLOW_OPERATORS if operator in plan]


def find_shuffled_scans(plan: str) -> list[str]:
    """Return the catalog tables whose scans feed an Exchange before any join."""
    shuffled_tables, path = [], []
    for indent, node in re.findall(r"^([ :+-]*)(?:\*\(\d+\) )?(\w.*)", plan, re.M):
        path = [
            *(entry for entry in path if entry[0] < len(indent)),
            (len(indent), node),
        ]
        if scan_match := re.match(r"FileScan parquet ([\w.]+)", node):
            ancestors = [
                name for _, name in path if re.match(r"Exchange|\w+Join", name)
            ]
            if ancestors and ancestors[-1].startswith("Exchange"):
                shuffled_tables.append(scan_match[1])
    return shuffled_tables


@contextmanager
def recording_writes(
    session: SparkSession | None = None,
) -> Iterator[list[tuple[str, str]]]:
    """Record the target and physical plan of every write and count in `session`, or in all sessions if it is None."""
    recorded_plans = []

    def record(frame: DataFrame, target: str) -> None:
        if session in (None, frame.sparkSession):
            recorded_plans.append((target, plan_text(frame)))

    def wrap_write(write):
        return lambda writer, target, **options: record(writer._df, target) or write(
            writer, target, **options
        )

    head = ClassicDataFrame.head
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", wrap_write(DataFrameWriter.parquet))
        patch.setattr(
            DataFrameWriter, "insertInto", wrap_write(DataFrameWriter.insertInto)
        )
        patch.setattr(
            ClassicDataFrame,
            "head",
            lambda frame, *args: record(frame, "counts") or head(frame, *args),
        )
        yield recorded_plans
