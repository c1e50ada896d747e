"""CSV dialect options and strict casting of string fields to their declared types.

Spark's built-in casts are lenient: they round extra decimal places, trim whitespace and accept ``yes`` as a
boolean or ``2024`` as a date. To avoid silent coercion, each field must match its type's pattern before casting.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, struct, when

from tallyfall.sources.schemas import Columns

# Embedded quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTIONAL_SECONDS_PATTERN = "([.][0-9]{1,6})?"
_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "boolean": "(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
}


def cast_record(
    raw_col: str, columns: Columns, *, fractional_seconds: bool = False
) -> Column:
    """Cast a struct of string fields to the declared types. Invalid values become null."""
    values = []
    for name, dtype in columns.items():
        value = col(f"{raw_col}.{name}")
        if dtype != "string":
            value = when(
                value.rlike(rf"\A{_get_type_pattern(dtype, fractional_seconds)}\z"),
                value.try_cast(dtype),
            )
        values.append(value.alias(name))
    return struct(*values)


def has_cast_failure(raw_col: str, typed_col: str, columns: Columns) -> Column:
    """Return a condition that is true if ``cast_record`` turned any non-null field into null."""
    cast_names = [name for name, dtype in columns.items() if dtype != "string"]
    return expr(
        " or ".join(
            f"({raw_col}.{name} is not null and {typed_col}.{name} is null)"
            for name in cast_names
        )
    )


def _get_type_pattern(dtype: str, fractional_seconds: bool) -> str:
    if decimal_match := re.fullmatch(r"decimal\(\d+,(\d+)\)", dtype):
        return f"[+-]?(?=[.]?[0-9])[0-9]*([.][0-9]{{0,{decimal_match[1]}}}0*)?"
    if dtype == "timestamp_ntz" and fractional_seconds:
        return _TIMESTAMP_PATTERN + _FRACTIONAL_SECONDS_PATTERN
    return _TYPE_PATTERNS[dtype]
