import math
import random
import statistics
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tallyfall.functions.dates import month_start
from tallyfall.functions.frames import create_small_dataframe, repeat_rows
from tallyfall.functions.intervals import (
    split_into_bins,
    explode_days,
    aggregate_intervals,
)
from tallyfall.functions.joins import lookup_join
from tallyfall.functions.medians import build_histogram, histogram_median
from tallyfall.functions.numbers import (
    Ratio,
    seconds_to_minutes,
    rounded_ratio,
    with_rounded_sum,
)
from tallyfall.functions.ranks import with_rank
from tests.builders import assert_same_rows, values


def round_half_up(value: Fraction, scale: int) -> Decimal:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value > 0 else -unscaled).scaleb(-scale)


def test_month_start_crosses_year_boundaries():
    assert month_start(date(2025, 12, 31), 1) == date(2026, 1, 1)
    assert month_start(date(2025, 1, 31), -13) == date(2023, 12, 1)


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    pairs = [
        (n, d)
        for n in (*range(-30, 31), 1005, 4_999_999_999)
        for d in (-8, 1, 3, 8, 200, 1000, 10**12)
    ]
    df = create_small_dataframe(spark, [*pairs, (1, 0)], "n bigint, d bigint")
    for n, d, actual in df.select(
        "n", "d", rounded_ratio(col("n"), col("d"), 2)
    ).collect():
        assert actual == (round_half_up(Fraction(n, d), 2) if d else None)


def test_rounded_sum_is_exact_at_and_near_rounding_ties(spark):
    rng = random.Random(1)
    cases = [[rng.randint(-60, 60) or 1 for _ in range(4)] for _ in range(3000)]
    cases += [
        [numerator, 2, offset, 10**18]
        for numerator in (149, -149)
        for offset in (-1, 0, 1)
    ] + [[1, 3, 1, 6]]
    ratios = [Ratio(col("a"), col("b")), Ratio(col("c"), col("d"))]
    df = create_small_dataframe(spark, cases, "a bigint, b bigint, c bigint, d bigint")
    for a, b, c, d, actual in with_rounded_sum(df, "total", ratios).collect():
        assert actual == round_half_up((Fraction(a, b) + Fraction(c, d)) / 100, 2)


def test_seconds_to_minutes_rounds_exactly(spark):
    df = create_small_dataframe(
        spark,
        [(n,) for n in (*range(-70, 70), 2**31 - 1, 10**17 + 1)],
        "seconds bigint",
    )
    for seconds, actual in df.select(
        "seconds", seconds_to_minutes(col("seconds"))
    ).collect():
        assert actual == round_half_up(Fraction(seconds, 60), 2)


def test_histogram_median_matches_exact_median(spark):
    rng = random.Random(2)
    groups = {
        key: [rng.choice([None, -3, 0, 1, 1, 8, 20]) for _ in range(1 + key % 7)]
        for key in range(80)
    }
    df = create_small_dataframe(
        spark,
        [(key, v) for key, group in groups.items() for v in group],
        "key int, value int",
    )
    medians = (
        build_histogram(df, ["key"], "value")
        .groupBy("key")
        .agg(histogram_median("value"))
    )
    for key, actual in medians.collect():
        non_null_values = [value for value in groups[key] if value is not None]
        assert actual == (
            statistics.median(non_null_values) if non_null_values else None
        )


@pytest.fixture(scope="module")
def spans():
    rng = random.Random(3)
    starts = [date(1969, 11, 1) + timedelta(days=rng.randrange(120)) for _ in range(60)]
    return [
        (n % 3, start, start + timedelta(days=rng.randint(1, 40)), n + 1)
        for n, start in enumerate(starts)
    ]


def test_aggregate_intervals_matches_daily_sums(spark, spans):
    intervals = create_small_dataframe(
        spark, spans, "key int, starts date, stops date, amount bigint"
    )
    aggregated = aggregate_intervals(intervals, ["key"], total=col("amount")).filter(
        "total > 0"
    )
    expected = (
        explode_days(intervals, "day")
        .groupBy("key", "day")
        .agg(F.sum("amount").alias("total"))
    )
    assert_same_rows(
        explode_days(aggregated, "day").select("key", "day", "total"), expected
    )


def test_bins_cover_each_day_once(spark, spans):
    intervals = create_small_dataframe(
        spark, spans, "key int, starts date, stops date, amount bigint"
    )
    actual = explode_days(split_into_bins(intervals, 16), "day")
    expected = explode_days(intervals, "day")
    assert_same_rows(actual.select("amount", "day"), expected.select("amount", "day"))


def test_repeat_rows_handles_counts_above_chunk_size(spark):
    df = create_small_dataframe(
        spark, [("none", 0), ("one", 1), ("many", 25)], "name string, copies bigint"
    )
    assert values(repeat_rows(df, "copies", chunk=10).groupBy("name").count()) == [
        ("many", 25),
        ("one", 1),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(shuffling_spark, how):
    df = shuffling_spark.range(6000).selectExpr(
        "id", "case id % 3 when 0 then 7 when 1 then id % 50 end as key"
    )
    lookup_df = shuffling_spark.range(40).selectExpr("id as key", "id * 2 as detail")
    actual = lookup_join(df, lookup_df, ["key"], how, spread_by="id")
    expected = df.join(lookup_df, "key", how)
    assert_same_rows(actual.select(*expected.columns), expected)


@pytest.mark.parametrize("hot_key, hot_id", [("7", "id"), ("null", "id"), ("7", "0")])
def test_lookup_join_distributes_skewed_key_across_partitions(spark, hot_key, hot_id):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(0, 90_000, numPartitions=64).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) as row_id",
        f"if(id % 3 = 0, {hot_key}, id % 5000) as key",
    )
    joined = lookup_join(
        df,
        session.range(5000).selectExpr("id as key", "id as detail"),
        ["key"],
        spread_by="row_id",
    )
    partition_counts = (
        joined.select(spark_partition_id().alias("task"), "detail")
        .groupBy("task")
        .count()
    )
    assert max(values(partition_counts, "count")) < 0.1 * 90_000


def test_ranks_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked = with_rank(
        session.range(900).selectExpr("id", "id % 3 as team"),
        "place",
        "team",
        desc("id"),
    )
    assert values(ranked, "id", "place") == [
        (row_id, 300 - row_id // 3) for row_id in range(900)
    ]


def test_rounded_sum_beyond_exact_precision_raises_only_near_ties(spark):
    def compute_total(numerator):
        ratios = [
            Ratio(lit(numerator), lit(10**18)),
            *[Ratio(lit(-1), lit(9 * 10**18))] * 2,
        ]
        return values(with_rounded_sum(spark.range(1), "total", ratios), "total")

    assert compute_total(26 * 10**17) == [0.03]
    with pytest.raises(Exception, match="too close to a half"):
        compute_total(25 * 10**17)
