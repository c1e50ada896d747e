"""Joins that handle key skew when neither side can be broadcast."""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallyfall.functions.frames import create_small_dataframe
from tallyfall.session import get_shuffle_partitions

_SKEW_SAMPLE_FRACTION = 0.02
_SALT_BUCKETS_PER_PARTITION = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
    *,
    spread_by: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has at most one row per join key. Join key types must match.

    If either side is within the session's broadcast threshold, this is a plain join. Otherwise, hot keys
    that would overload a shuffle partition are detected first and salted across partitions. Only their
    lookup rows are replicated, so other keys incur no extra cost. Null is also considered as a hot key.

    ``spread_by`` names a column of ``df`` that varies within a key and is hashed into the salt. ``probe`` is a
    cheaper-to-scan DataFrame with roughly the same key distribution as ``df``. Neither affects the result.
    """
    on = list(on)
    probe = df if probe is None else probe
    if _fits_broadcast(probe) or _fits_broadcast(lookup_df):
        return df.join(lookup_df, on, how)
    hot_keys = find_hot_keys(probe, on)
    if not hot_keys:
        return df.join(lookup_df, on, how)

    salt_buckets_df = broadcast(
        create_small_dataframe(
            df.sparkSession, hot_keys.items(), "_key bigint, _slices int"
        )
    )
    num_buckets = coalesce("_slices", lit(1))

    def with_salt_buckets(frame: DataFrame) -> DataFrame:
        return frame.withColumn("_key", xxhash64(*on)).join(
            salt_buckets_df, "_key", "left"
        )

    # The partition id spreads out exact duplicates. Unlike a random salt, it is stable across task retries.
    salt = pmod(F.hash(spread_by, spark_partition_id()), num_buckets)
    left_df = with_salt_buckets(df).withColumn("_salt", salt).drop("_key", "_slices")
    right_df = with_salt_buckets(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return left_df.join(right_df.drop("_key", "_slices"), [*on, "_salt"], how).drop(
        "_salt"
    )


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Return salt bucket counts by key hash for keys estimated to fill at least half a shuffle partition.

    There are at most two such keys per shuffle partition, regardless of the row count.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sampled_keys_df = df.select(xxhash64(*on).alias("key")).sample(
        _SKEW_SAMPLE_FRACTION, seed=0
    )
    counts_df = sampled_keys_df.groupBy("key").count()
    # Collect the total in the same action, under a null key. It has the largest count, so it sorts first.
    total_df = counts_df.agg(F.sum("count").alias("count"))
    sorted_counts_df = counts_df.unionByName(
        total_df, allowMissingColumns=True
    ).orderBy(desc("count"), "key")
    total_row, *top_rows = sorted_counts_df.take(2 * num_partitions + 1)
    load_by_key = {
        row["key"]: num_partitions * row["count"] / total_row["count"]
        for row in top_rows
    }
    return {
        key: math.ceil(load * _SALT_BUCKETS_PER_PARTITION)
        for key, load in load_by_key.items()
        if load >= 0.5
    }


def force_shuffle_join(exploded_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an exploded DataFrame, since Spark estimates its size from before the explode."""
    return exploded_df.hint("merge")


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of a DataFrame's inputs, as reported by ``explain("cost")``."""
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size reported by ``explain("cost")`` is within the auto-broadcast threshold."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
