"""Persisted SCD Type 2 subscription history that supports late-arriving updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallyfall.operators.history import (
    TRACKED_COLUMNS,
    get_all_states,
    build_scd2_history,
)
from tallyfall.sources.keyed_logs import KeyedLog


class SubscriptionHistory:
    """SCD Type 2 versions of each subscription, stored alongside a log of all its states.

    The versions alone are not enough: an update that was a no-op on arrival can still create a version
    if a late-arriving update is inserted before it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tracked_cols: Sequence[str] = TRACKED_COLUMNS,
    ) -> None:
        self.tracked = tracked_cols
        business_key = ["subscription_id"]
        self.states = KeyedLog(
            spark, f"{root}/states", [*business_key, "update_id"], found_by=business_key
        )
        self.versions = KeyedLog(
            spark,
            f"{root}/versions",
            [*business_key, "version_no"],
            found_by=business_key,
            present="is_current is not null",
        )

    def initialize(self, subscriptions: DataFrame, updates: DataFrame) -> None:
        """Build the initial history from the extract and updates. If it already exists, only apply the updates."""
        if self.states.exists():
            self.apply(updates)
        else:
            self._record(self._distinct(get_all_states(subscriptions, updates)))

    def apply(self, updates: DataFrame) -> None:
        """Log previously unseen updates and rebuild the history of the affected subscriptions."""
        logged_df = self.states.entries(for_keys=updates).filter(
            "update_id is not null"
        )
        self._record(self._distinct(updates).join(logged_df, "update_id", "left_anti"))

    def read(self) -> DataFrame:
        """Return the SCD Type 2 history."""
        return self.versions.read()

    def _distinct(self, states: DataFrame) -> DataFrame:
        return states.select(
            "update_id", "subscription_id", "updated_at", *self.tracked
        ).distinct()

    def _record(self, new_states: DataFrame) -> None:
        self.states.append(new_states)
        revision = self.states.version()
        if not self.versions.exists():
            self.versions.append(
                build_scd2_history(self.states.entries(), self.tracked),
                revision=revision,
            )
            return
        # Filtering by revision also picks up states logged by an interrupted run.
        unprocessed_df = self.states.entries().filter(
            col("revision") > self.versions.notes()["revision"]
        )
        affected_keys_df = unprocessed_df.select("subscription_id").distinct()
        desired_df = build_scd2_history(
            self.states.entries(for_keys=affected_keys_df), self.tracked
        )
        changes_df = _compute_changeset(
            self.versions.read(for_keys=affected_keys_df), desired_df, self.versions.key
        )
        self.versions.append(changes_df, revision=revision)


def _compute_changeset(
    existing_df: DataFrame, desired_df: DataFrame, key: list[str]
) -> DataFrame:
    """Return new or changed rows to upsert, plus a null-valued tombstone for each key missing from ``desired_df``."""
    values = struct(*(column for column in desired_df.columns if column not in key))
    return (
        desired_df.select(*key, values.alias("wanted"))
        .join(existing_df.select(*key, values.alias("stored")), key, "full")
        .filter("not wanted <=> stored")
        .select(*key, "wanted.*")
    )
