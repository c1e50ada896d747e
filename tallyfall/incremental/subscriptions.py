"""Current subscription state, maintained from updates that may be late, duplicated or out of order."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from tallyfall.operators.history import (
    STATE_COLUMNS,
    get_initial_states,
    get_latest_states,
)
from tallyfall.sources.keyed_logs import KeyedLog


class SubscriptionState:
    """One row per subscription, with its source update and the revision that wrote it (``stored_in``)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedLog(spark, path, ["subscription_id"], by_key=True)

    def initialize(self, subscriptions: DataFrame) -> None:
        """Create the table from the extract if it does not exist."""
        if not self.table.exists():
            self._store(
                get_initial_states(subscriptions).withColumn(
                    "replaces", when(lit(False), struct("*"))
                )
            )

    def apply(self, updates: DataFrame, **metadata: Any) -> None:
        """Upsert each subscription's latest update in the batch if it is newer than the stored state."""
        existing_df = self.table.read(for_keys=updates).select(
            "subscription_id", struct(*STATE_COLUMNS).alias("replaces")
        )
        is_newer = struct("updated_at", "update_id") > struct(
            "replaces.updated_at", "replaces.update_id"
        )
        latest_df = get_latest_states(updates.selectExpr(*STATE_COLUMNS)).join(
            existing_df, "subscription_id", "left"
        )
        self._store(
            latest_df.filter(isnull("replaces.update_id") | is_newer), **metadata
        )

    def revision(self) -> int:
        """Return the table version, which increases with every batch."""
        return self.table.version()

    def changed_after(self, revision: int) -> DataFrame:
        """Return all states written after ``revision``, each with its previous state, if any, in ``replaces``."""
        return self.table.entries().filter(col("stored_in") > revision)

    def read(self) -> DataFrame:
        """Return the current state of each subscription."""
        return self.table.read().drop("replaces")

    def _store(self, states: DataFrame, **metadata: Any) -> None:
        self.table.append(
            states.withColumn("stored_in", lit(self.revision() + 1)), **metadata
        )
