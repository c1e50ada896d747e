"""Detect candidate duplicate keys with a Bloom filter, without shuffling full rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyfall.functions.frames import is_true
from tallyfall.sources.scratch import materialize

# Blocked Bloom filter: a key's hash selects one of 2^20 words and three of that word's 2^6 bits.
_WORD_BITS, _POSITION_BITS, _POSITIONS = 20, 6, 3
_DIGEST_BITS = _WORD_BITS + _POSITIONS * _POSITION_BITS


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a known unique key and duplicate candidates. Null is treated as a key.

    Only short key hashes are shuffled. Duplicate hashes populate a Bloom filter of at most 2^20 words, which is
    broadcast. The candidates include every row with a duplicate key, plus false positives: about 5% of
    unique rows at ten million duplicate keys, and nearly all at a hundred million.

    ``df`` is scanned eagerly, and again whenever either output is evaluated.
    """
    digest = pmod(xxhash64(key), lit(1 << _DIGEST_BITS))
    duplicates_df = df.groupBy(digest.alias("digest")).count().filter("count > 1")
    bloom_df = duplicates_df.groupBy(_word_index(col("digest")).alias("_word")).agg(
        bit_or(_bits(col("digest"))).alias("_set")
    )
    joined_df = df.join(
        broadcast(materialize(bloom_df, "repeat-marks")),
        _word_index(digest) == col("_word"),
        "left",
    )
    is_candidate = is_true(col("_set").bitwiseOR(_bits(digest)) == col("_set"))
    return joined_df.filter(~is_candidate).select(*df.columns), joined_df.filter(
        is_candidate
    ).select(*df.columns)


def _word_index(digest: Column) -> Column:
    return digest % (1 << _WORD_BITS)


def _bits(digest: Column) -> Column:
    offsets = range(_WORD_BITS, _DIGEST_BITS, _POSITION_BITS)
    positions = (
        (shiftright(digest, offset) % (1 << _POSITION_BITS)).cast("int")
        for offset in offsets
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), masks)
