"""Split a model into clean and quarantined rows based on its data quality checks.

The model's first column is its primary key and must have ``Unique`` and ``NotNull`` checks. Rows that fail
only the key's uniqueness check are deduplicated, keeping one row per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    concat_ws,
    count,
    lit,
    split,
    struct,
    when,
)

from tallyfall.functions.frames import repeat_rows, union_all
from tallyfall.functions.joins import lookup_join
from tallyfall.operators.checks import (
    Check,
    ModelLookup,
    Relationship,
    RowCheck,
    Unique,
)


def find_invalid_rows(
    model: DataFrame,
    checks: Sequence[Check],
    get_parent: ModelLookup,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that fail any check, with their ``failed_checks``. For ``probe``, see ``lookup_join``."""
    flagged, fail_conditions = model, {}
    for check in checks:
        if isinstance(check, RowCheck):
            fail_conditions[check.label] = check.is_broken()
        else:
            flags = _find_invalid_values(check, model, get_parent).select(
                check.column, lit(True).alias(check.label)
            )
            flagged = lookup_join(
                flagged,
                flags,
                [check.column],
                spread_by=model.columns[0],
                probe=probe or model,
            )
            fail_conditions[check.label] = col(check.label)
    failed_checks = concat_ws(
        ",", *(when(fail_conditions[label], label) for label in sorted(fail_conditions))
    )
    return flagged.select(*model.columns, failed_checks.alias("failed_checks")).filter(
        "failed_checks != ''"
    )


def get_clean_rows(
    model: DataFrame, invalid_rows: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Return the valid, deduplicated rows with the model's original columns."""
    key = model.columns[0]
    invalid_ids = invalid_rows.select(key).distinct()
    valid_rows = lookup_join(
        model.dropna(subset=[key]),
        invalid_ids,
        [key],
        "left_anti",
        spread_by=key,
        probe=probe,
    )
    return valid_rows.union(_deduplicate_valid_rows(invalid_rows).drop("failed_checks"))


def get_quarantined_rows(invalid_rows: DataFrame) -> DataFrame:
    """Return every rejected row, including duplicates, with its original values and ``failed_checks``."""
    # Unlike exceptAll, this avoids processing all copies of a row in a single task.
    signed_rows = union_all(
        [
            invalid_rows.selectExpr("*", "1 as sign"),
            _deduplicate_valid_rows(invalid_rows).selectExpr("*", "-1 as sign"),
        ]
    )
    return repeat_rows(
        signed_rows.groupBy(*invalid_rows.columns).agg(F.sum("sign").alias("copies")),
        "copies",
    )


def summarize_quarantine(quarantined: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each record id's quarantined row count and the checks that any of its rows failed."""
    failed_checks = split("failed_checks", ",")
    label_exprs = (
        when(bool_or(array_contains(failed_checks, label)), label)
        for label in sorted(check.label for check in checks)
    )
    return quarantined.groupBy(col(quarantined.columns[0]).alias("record_id")).agg(
        concat_ws(",", *label_exprs).alias("failed_checks"),
        count("*").alias("quarantined_rows"),
    )


def _find_invalid_values(
    check: Check, model: DataFrame, get_parent: ModelLookup
) -> DataFrame:
    if isinstance(check, Relationship):
        return check.missing_values(model, get_parent(check.parent))
    # Making the join key an aggregate blocks null filter pushdown, so both join sides reuse the model's shuffle.
    value_counts = model.groupBy(col(check.column).alias("value")).agg(
        count(check.column).alias("rows"), F.max(check.column).alias(check.column)
    )
    return value_counts.filter("rows > 1")


def _deduplicate_valid_rows(invalid_rows: DataFrame) -> DataFrame:
    key, *value_columns = invalid_rows.columns
    duplicates = invalid_rows.filter(col("failed_checks") == Unique(key).label)
    return (
        duplicates.groupBy(key)
        .agg(F.min(struct(*value_columns)).alias("first"))
        .select(key, "first.*")
    )
