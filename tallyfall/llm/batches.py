"""Helpers for applying Python functions to Arrow batches of documents in size-bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallyfall
from tallyfall.sources.folders import Folder
from tallyfall.sources.scratch import new_scratch_dir

# One list, numpy array or Arrow array per result column.
Columns = Iterable[Sequence | np.ndarray | pa.Array]

_CHUNK_BYTES = 2**20
_ROW_BYTES = 64
_ARCHIVE_NAME = "tallyfall-package.zip"


def sanitised_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitised ``text`` only, to avoid name collisions with operators' temporary columns."""
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), sanitised_text().alias("text")
    )


def with_computed_columns(
    docs_df: DataFrame,
    func: Callable[..., Columns],
    ddl: str,
    *extra_cols: Column,
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` returns for each chunk of texts and the matching chunks of ``extra_cols``.

    Other columns stay in the JVM. An existing column with the same name as an output column is replaced.
    """
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_columns(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[rows] for column in columns))
            for rows in get_chunk_slices(columns[0], chunk_bytes)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    distribute_package(docs_df.sparkSession)
    # Wrap the UDF in a generator (inline) so that a filter on the new columns cannot make Spark evaluate it twice.
    return docs_df.select(
        *_columns_except(docs_df, schema.names),
        inline(array(compute_columns(sanitised_text(), *extra_cols))),
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches, producing any number of batches with schema ``ddl``."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    distribute_package(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def get_chunk_slices(strings: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of the array, each covering at most ``chunk_bytes`` excluding its last string."""
    sizes = pc.binary_length(strings).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // chunk_bytes))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(strings)])
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks bounded by the byte size of the given string column."""
    return (
        batch[rows]
        for batch in batches
        for rows in get_chunk_slices(batch[column], chunk_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by a numeric key so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on all executors via shared storage, once per application."""
    if any(name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
        return
    folder = Folder(spark, new_scratch_dir(spark, "package"))
    folder.publish_bytes(_ARCHIVE_NAME, _build_package_archive())
    spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")


@cache
def _build_package_archive() -> bytes:
    root = Path(tallyfall.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(root.rglob("*.py")):
            archive.write(module, module.relative_to(root.parent))
    return buffer.getvalue()


def _columns_except(df: DataFrame, excluded: Sequence[str]) -> list[Column]:
    return [
        col("`" + name.replace("`", "``") + "`") for name in df.drop(*excluded).columns
    ]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
