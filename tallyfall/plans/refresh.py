"""Scheduled incremental refresh: propagate newly loaded rows to all ten tables without a full rebuild.

The four large tables are updated incrementally. The other six have one row per account, subscription, cancellation
or month, and are overwritten. Each table commits its rows together with its watermark, so rerunning an interrupted
refresh resumes from each table's last commit.
"""

from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyfall.functions.dates import timestamp_ntz_literal
from tallyfall.incremental.scorecard import IncrementalScorecard
from tallyfall.incremental.spine import IncrementalSpine
from tallyfall.incremental.usage import IncrementalUsageFact
from tallyfall.operators import facts, staging
from tallyfall.plans.catalog import BUILD_STAGES
from tallyfall.plans.models import Models
from tallyfall.plans.quality import QualityReport, check_models
from tallyfall.plans.warehouse import Warehouse
from tallyfall.session import run_in_parallel
from tallyfall.sources.raw import FrameSources, Sources, get_incremental_rows
from tallyfall.sources.scratch import materialize
from tallyfall.sources.tables import Table


class _IncrementalModel(Protocol):
    """A model whose table stores internal columns in addition to its published schema."""

    table: Table

    def read(self) -> DataFrame:
        """Return the model without its internal columns."""


class _IngestedFeed:
    """An append-only table of the rows ingested from a feed, including duplicates."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path)

    def take(self, feed_df: DataFrame) -> None:
        """Append the rows loaded after the stored watermark."""
        new_rows_df, watermark = get_incremental_rows(
            feed_df, self.table.notes().get("loaded_through")
        )
        versioned_df = new_rows_df.drop("loaded_at").withColumn(
            "revision", lit(self.table.version() + 1)
        )
        self.table.append(versioned_df, loaded_through=watermark)

    def read(self) -> DataFrame:
        """Return all ingested rows."""
        return self.table.read().drop("revision")


class RefreshedWarehouse(Warehouse):
    """A warehouse updated incrementally by :meth:`refresh`. Its large tables are stored under ``<root>/maintained``."""

    def __init__(
        self, spark: SparkSession, root: str, sql_prefix: str | None = "analytics"
    ) -> None:
        super().__init__(spark, root, sql_prefix)
        self._spine = IncrementalSpine(spark, f"{root}/maintained")
        self._usage = IncrementalUsageFact(spark, f"{root}/maintained/usage")
        self._tickets = _IngestedFeed(spark, f"{root}/maintained/tickets")
        self._churn_events = _IngestedFeed(spark, f"{root}/maintained/churn_events")
        self._scorecard = IncrementalScorecard(spark, f"{root}/maintained/scorecard")

    def refresh(
        self, sources: Sources, as_of: date, loaded_before: date | None = None
    ) -> QualityReport:
        """Ingest the rows loaded since the last refresh, update every table and store the check results.

        The first refresh initializes subscriptions from the extract; later refreshes apply changes from
        ``subscription_updates``. The warehouse never moves back to an earlier ``as_of``.
        """

        def read_feed(name: str) -> DataFrame:
            df = sources.read(name)
            return (
                df.filter(col("loaded_at") < timestamp_ntz_literal(loaded_before))
                if loaded_before
                else df
            )

        as_of = max(
            as_of,
            date.fromisoformat(
                self._spine.table.notes().get("as_of", as_of.isoformat())
            ),
        )
        run_id = self.start_run(as_of=as_of.isoformat(), is_refresh=True)
        ingest_steps = [
            lambda: self._take_subscriptions(
                sources.read("subscriptions"), read_feed("subscription_updates"), as_of
            ),
            lambda: self._tickets.take(
                facts.build_ticket_fact(read_feed("support_tickets"))
            ),
            lambda: self._churn_events.take(read_feed("churn_events")),
        ]
        run_in_parallel(self.spark, lambda step: step(), ingest_steps)
        self._take_usage(read_feed("feature_usage"))
        self._scorecard.refresh(self._usage, self._tickets.table)

        models = self._models(sources.read("accounts"), as_of)

        def rebuild_model(name: str) -> None:
            models.pin(
                name,
                self.publish(
                    name, models.get(name), run=run_id, as_of=as_of.isoformat()
                ),
            )

        for stage in BUILD_STAGES[1:]:
            run_in_parallel(
                self.spark,
                rebuild_model,
                [spec.name for spec in stage if spec.name not in self._maintained],
            )
        report = check_models(self.spark, models)
        self.check_results().replace(
            report.to_frame(self.spark).coalesce(1), run=run_id
        )
        self.register(self._maintained)
        return report

    def table(self, name: str) -> Table:
        return (
            self._maintained[name].table
            if name in self._maintained
            else super().table(name)
        )

    def read(self, name: str) -> DataFrame:
        return (
            self._maintained[name].read()
            if name in self._maintained
            else super().read(name)
        )

    @cached_property
    def _maintained(self) -> dict[str, _IncrementalModel]:
        return {
            "monthly_subscription_spine": self._spine,
            "fct_feature_usage": _UsageFactView(self._usage),
            "fct_support_tickets": self._tickets,
            "fct_account_health_scorecard": self._scorecard,
        }

    def _take_subscriptions(
        self, extract_df: DataFrame, updates_df: DataFrame, as_of: date
    ) -> None:
        self._spine.initialize(extract_df, as_of)
        batch_df, watermark = get_incremental_rows(
            updates_df, self._spine.state.table.notes().get("loaded_through")
        )
        self._spine.refresh(batch_df, as_of, loaded_through=watermark)

    def _take_usage(self, raw_usage_df: DataFrame) -> None:
        """Merge new usage, then reassign stored usage for subscriptions that are new or moved to another account."""
        state = self._spine.state
        self._usage.advance(raw_usage_df, state.read())
        changed_df = state.changed_after(
            self._usage.table.notes().get("owners_revision", 1)
        )
        account_mapping_df = state.table.read(
            for_keys=changed_df.filter("not account_id <=> replaces.account_id")
        )
        account_mapping_df = materialize(
            account_mapping_df.select("subscription_id", "account_id"), "new-owners"
        )
        self._usage.reassign(account_mapping_df, owners_revision=state.revision())

    def _models(self, accounts_df: DataFrame, as_of: date) -> Models:
        source_dfs = {
            "accounts": accounts_df,
            "subscriptions": self._spine.state.read(),
            "support_tickets": self._tickets.read(),
            "churn_events": self._churn_events.read(),
        }
        models = Models(FrameSources(source_dfs), as_of, store_shared=True)
        models.pin(
            "stg_feature_usage", self._usage.read().select(*staging.USAGE_COLUMNS)
        )
        for name in self._maintained:
            models.pin(name, self.read(name))
        return models


class _UsageFactView:
    """An adapter that exposes the incremental usage fact with the same schema as a full build."""

    def __init__(self, usage: IncrementalUsageFact) -> None:
        self.table = usage.table
        self._usage = usage

    def read(self) -> DataFrame:
        """Return the usage fact without the ``batch_no`` column."""
        return self._usage.read().drop("batch_no")


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the warehouse at ``root`` for reading, whether its last run was a build or a refresh."""
    warehouse = Warehouse(spark, root)
    return (
        RefreshedWarehouse(spark, root)
        if warehouse.last_run().get("is_refresh")
        else warehouse
    )
