"""Store token ids in Parquet files that support selective reads.

A dataset is a directory with two tables. ``tokens`` has one file per shard and one row per document, in
ascending ``doc_id`` order within and across files. ``shards`` has one row per file with its start offset
in the global token stream; it is written last, so a dataset without it is incomplete.

Token ids are stored in a list column alongside small metadata columns. Column pruning lets metadata-only reads
skip the id pages, and a pushed-down ``doc_id`` filter skips row groups using statistics and pages using page indexes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id, xxhash64

from tallyfall.llm.batches import Columns, select_id_and_text, iter_chunks, map_batches
from tallyfall.llm.text_encoders import TextEncoder
from tallyfall.llm.word_cache import LOOKUP_BYTES

_TOKEN_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARD_SCHEMA = "shard int, n_docs long, n_tokens long, first_doc_id long, last_doc_id long, start long"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding and size settings. Smaller pages allow more selective reads but produce larger files."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 128

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return Spark Parquet writer options. In format version 2, integers without a dictionary are delta-encoded."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.column.statistics.enabled#ids.list.element": False,
            "parquet.size.statistics.enabled": False,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize all documents and write them as a new dataset at ``path``.

    A null or empty text encodes to just the EOS id. Rows with a null ``doc_id`` sort first; rows with duplicate
    ids are all written, ordered by text hash. Long texts are not split across rows, other columns are dropped,
    and empty input produces a readable, empty dataset.
    """
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokens_written = 0
        for chunk in iter_chunks(batches, "text", LOOKUP_BYTES):
            ids = broadcast_encoder.value.encode(chunk["text"])
            offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
            tokens_written = offsets[-1]
            yield chunk["doc_id"], chunk["shard"], offsets[:-1], np.diff(offsets), ids

    # The last two keys are only tiebreakers, so that even duplicate rows can be spread across shards.
    sort_keys = ["doc_id", "text_hash", "split"]
    sorted_docs = (
        select_id_and_text(docs)
        .withColumns({"text_hash": xxhash64("text"), "split": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", spark_partition_id().alias("shard"), "text")
    )
    map_batches(sorted_docs, encode_partition, _TOKEN_SCHEMA).write.options(
        **layout.writer_options()
    ).parquet(f"{path}/tokens")

    shards = (
        _read_tokens(spark, path)
        .groupBy("shard")
        .agg(
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
        )
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("start", start_offset).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Select and filter the result as usual; Spark reads only the columns, row groups and pages needed.
    """
    shard_offsets = read_shards(spark, path).select(
        "shard", col("start").alias("shard_start")
    )
    # Small enough to broadcast: the writer produces at most one shard per shuffle partition.
    tokens = _read_tokens(spark, path).join(broadcast(shard_offsets), "shard")
    return tokens.select(
        "doc_id", (col("shard_start") + col("offset")).alias("start"), "n_tokens", "ids"
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read per-file shard metadata: document and token counts, ``doc_id`` range and global token offset."""
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).parquet(f"{path}/tokens")
