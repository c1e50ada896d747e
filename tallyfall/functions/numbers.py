"""Exact arithmetic for reported figures.

Averages and scores often land exactly on a half, where a double may round either way and move an account
into another tier. Everything here rounds the exact value once, halves away from zero.
"""

import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    lit,
    nullif,
    raise_error,
    try_add,
    try_divide,
    try_multiply,
    when,
)

MONEY_TYPE = "decimal(18,2)"

# A double holds about 16 digits. Up to this size, the errors of a few additions stay far below 1/4.
_DOUBLE_PRECISION_LIMIT = 1e14


class Ratio(NamedTuple):
    """A quotient of two integer columns, kept apart so that it can be added and rounded exactly."""

    numerator: Column
    denominator: Column

    def estimate(self) -> Column:
        """The quotient as a double; null if the denominator is zero."""
        return try_divide(self.numerator, self.denominator)


def coalesce_zero(value: Column | str) -> Column:
    """The value, with null counted as zero."""
    return coalesce(value, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Aggregate: the total of a money column, zero if there are no values."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TYPE)


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Integer division, truncated towards zero."""
    return call_function("div", numerator, lit(denominator))


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """The quotient of two bigint or decimal columns to ``places``; null if the denominator is zero."""
    # Cutting off after one extra digit never moves a value across a half.
    digits = integer_divide(numerator * 10 ** (places + 1), nullif(denominator, lit(0)))
    return F.round(_scale_to_decimal(digits, places + 1), places).cast(
        f"decimal(18,{places})"
    )


def rounded_mean(total: Column, count: Column, places: int) -> Column:
    """The mean of values with up to two decimals, to ``places``; null if there are no values."""
    # Dividing integers is many times faster than dividing decimals.
    return rounded_ratio((total * 100).cast("bigint"), count * 100, places)


def with_rounded_sum(
    frame: DataFrame, name: str, hundredths: Sequence[Ratio]
) -> DataFrame:
    """Add a sum of ratios, each given in hundredths, as a decimal column with two places.

    With common denominator d, a sum is either exactly a half or at least 1/2d away from one. Pushing its
    estimate outwards by 1/4d therefore rounds it correctly, as long as doubles can resolve that much.
    Only rows with very large numbers pay for decimal arithmetic. Beyond its 38 digits, the estimate is used
    if it is too far from a half to round wrongly, and otherwise the query fails.
    """
    sides = {
        f"_{side}{n}": value
        for n, part in enumerate(hundredths)
        for side, value in part._asdict().items()
    }
    parts = [
        Ratio(col(f"_numerator{n}"), col(f"_denominator{n}"))
        for n in range(len(hundredths))
    ]
    estimates = [part.estimate() for part in parts]
    in_doubles = {
        "_sum": reduce(operator.add, estimates),
        "_size": reduce(operator.add, map(F.abs, estimates)),
        "_common": F.abs(
            reduce(operator.mul, (part.denominator.cast("double") for part in parts))
        ),
    }
    pushed = expr("bigint(_sum + signum(_sum) * (0.5D + 0.25D / greatest(_common, 1)))")
    is_clear = F.abs(F.abs("_sum") % 1 - 0.5) > col(
        "_size"
    ) / _DOUBLE_PRECISION_LIMIT + 0.25 / col("_common")
    undecided = raise_error(f"{name} is too close to a half to be rounded exactly")
    exact = coalesce(
        _rounded_decimal_sum(parts), when(is_clear, pushed).otherwise(undecided)
    )
    is_large = col("_size") * col("_common") > _DOUBLE_PRECISION_LIMIT
    result = _scale_to_decimal(when(is_large, exact).otherwise(pushed), 2).cast(
        "decimal(18,2)"
    )
    # Behind a generator, the expression is not copied into every later filter on the result. The copies
    # would make the generated method too long for the JIT compiler.
    prepared = frame.withColumns(sides).withColumns(in_doubles)
    return prepared.withColumn(name, explode(array(result))).drop(*sides, *in_doubles)


def seconds_to_minutes(seconds: Column) -> Column:
    """Whole seconds as minutes with two places."""
    half_hundredths = integer_divide(seconds.cast("bigint") * 10, 3)
    return _scale_to_decimal(
        half_hundredths - integer_divide(half_hundredths, 2), 2
    ).cast("decimal(18,2)")


def _rounded_decimal_sum(parts: Sequence[Ratio]) -> Column:
    numerator, denominator = (side.cast("decimal(38,0)") for side in parts[0])
    for part in parts[1:]:
        numerator = try_add(
            try_multiply(numerator, part.denominator),
            try_multiply(denominator, part.numerator),
        )
        denominator = try_multiply(denominator, part.denominator)
    return integer_divide(
        F.round(integer_divide(try_multiply(numerator, lit(10)), denominator), -1), 10
    )


def _scale_to_decimal(digits: Column, places: int) -> Column:
    return digits * lit(Decimal(1).scaleb(-places))
