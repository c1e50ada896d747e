"""Persisted totals that are updated with each batch's deltas instead of being recomputed."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from tallyfall.functions.frames import prepend_literal_columns
from tallyfall.functions.numbers import coalesce_zero
from tallyfall.sources.keyed_logs import KeyedLog
from tallyfall.sources.tables import Table


def is_batch_applied(table: Table, batch_id: int) -> bool:
    """Return whether the batch was already committed to the table, for example before a restart."""
    last_batch_id = table.notes().get("batch_id")
    return last_batch_id is not None and last_batch_id >= batch_id


class RunningTotals:
    """Per-key totals that apply each batch of signed deltas exactly once. Reads are filtered by ``present``."""

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], present: str = "true"
    ) -> None:
        self.table = KeyedLog(spark, path, key, present=present, by_key=True)

    def add(
        self,
        deltas_df: DataFrame,
        batch_id: int,
        derive_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
        **metadata: Any,
    ) -> None:
        """Add the non-key columns of ``deltas_df`` to each key's totals, then apply ``derive_columns`` to them."""
        if is_batch_applied(self.table, batch_id):
            return
        key = self.table.key
        measures = [column for column in deltas_df.columns if column not in key]
        combined_df = prepend_literal_columns(deltas_df, _is_new=True)
        if self.table.exists():
            combined_df = combined_df.union(
                prepend_literal_columns(
                    self.table.read(for_keys=deltas_df).select(*deltas_df.columns),
                    _is_new=False,
                )
            )
        sum_exprs = (coalesce_zero(F.sum(name)).alias(name) for name in measures)
        totals_df = combined_df.groupBy(*key).agg(
            *sum_exprs, bool_or("_is_new").alias("_is_new")
        )
        self.table.append(
            derive_columns(totals_df.filter("_is_new").drop("_is_new")),
            batch_id=batch_id,
            **metadata,
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.table.read()
