"""Incremental maintenance of the usage fact table."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, explode_outer, isnull, lit, struct

from tallyfall.functions.joins import lookup_join
from tallyfall.operators.facts import build_usage_fact, with_duration_minutes
from tallyfall.operators.staging import (
    USAGE_COLUMNS,
    stage_feature_usage,
    usage_precedence,
)
from tallyfall.sources.keyed_logs import KeyedLog
from tallyfall.sources.raw import get_incremental_rows


class IncrementalUsageFact:
    """The persisted usage fact table, with the ``batch_no`` that first delivered each row's values."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedLog(spark, path, ["usage_id"], by_key=True)

    def advance(
        self,
        raw_usage: DataFrame,
        subscriptions: DataFrame,
        batch_no: int | None = None,
    ) -> None:
        """Merge the raw rows loaded after the stored watermark. ``batch_no`` defaults to the next batch number."""
        checkpoint = self.table.notes()
        batch, watermark = get_incremental_rows(
            raw_usage, checkpoint.get("loaded_through")
        )
        if batch_no is None:
            batch_no = checkpoint.get("batch_no", -1) + 1
        if not checkpoint or watermark != checkpoint.get("loaded_through"):
            self.merge(batch, subscriptions, batch_no, loaded_through=watermark)

    def merge(
        self,
        raw_usage: DataFrame,
        subscriptions: DataFrame,
        batch_no: int,
        **metadata: Any
    ) -> None:
        """Upsert the records of a batch that are new or take strict precedence over the stored version."""
        # Look up accounts first, so that one shuffle on usage_id serves both deduplication and bucketing. Collect each
        # subscription's accounts into an array, so that duplicate subscriptions are not mistaken for duplicate usage.
        account_lookup = subscriptions.filter("subscription_id is not null").groupBy(
            "subscription_id"
        )
        account_lookup = account_lookup.agg(
            collect_list(struct("account_id"))["account_id"].alias("account_id")
        )
        incoming = build_usage_fact(
            raw_usage.select(*USAGE_COLUMNS), account_lookup, raw_usage
        )
        staged = with_duration_minutes(stage_feature_usage(incoming, "account_id"))
        empty_usage = raw_usage.limit(0).withColumn("account_id", lit(""))
        existing = (
            self.table.read(for_keys=raw_usage) if self.table.exists() else empty_usage
        )
        joined = staged.join(
            existing.select("usage_id", _replaced_row_struct()), "usage_id", "left"
        )
        should_upsert = isnull("replaces") | (
            usage_precedence() < usage_precedence("replaces.")
        )
        upserts = joined.filter(should_upsert).select(*incoming.columns, "replaces")
        upserts = upserts.withColumn("account_id", explode_outer("account_id"))
        self.table.append(
            upserts.withColumn("batch_no", lit(batch_no)), batch_no=batch_no, **metadata
        )

    def reassign(self, account_lookup: DataFrame, **metadata: Any) -> None:
        """Update the stored usage of the given subscriptions with their new ``account_id``."""
        account_lookup = account_lookup.selectExpr(
            "subscription_id", "account_id as new_account_id"
        )
        keys = self.table.entries().select("usage_id", "subscription_id")
        affected = lookup_join(
            keys, account_lookup, ["subscription_id"], "left_semi", spread_by="usage_id"
        )
        existing = self.table.read(for_keys=affected)
        joined = lookup_join(
            existing,
            account_lookup,
            ["subscription_id"],
            "inner",
            spread_by="usage_id",
            probe=affected,
        )
        updates = {
            "replaces": _replaced_row_struct(),
            "account_id": col("new_account_id"),
        }
        self.table.append(
            joined.filter("not account_id <=> new_account_id").withColumns(updates),
            **metadata
        )

    def changed_after(self, revision: int) -> DataFrame:
        """Return the rows written after a table revision, each with the row that it ``replaces``, if any."""
        return self.table.entries().filter(col("revision") > revision)

    def read(self) -> DataFrame:
        """Return the current snapshot of the fact table."""
        return self.table.read().drop("replaces")


def _replaced_row_struct() -> Column:
    return struct(*USAGE_COLUMNS[1:], "account_id").alias("replaces")
