"""Warehouse storage: models are written to ``<root>/<layer>/<model>`` and run history to ``<root>/audit``."""

from collections.abc import Iterable
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyfall.operators.staging import STAGING_VIEWS
from tallyfall.plans.catalog import MODELS, STAGING
from tallyfall.plans.models import Models
from tallyfall.sources.folders import Journal
from tallyfall.sources.raw import FrameSources
from tallyfall.sources.tables import Table


class Warehouse:
    """The tables stored under one root directory.

    Each model is registered as the SQL view ``<sql_prefix>_<layer>.<model>`` as soon as it is published. Until then,
    the view points to the previous version. No catalog views are registered if there is no ``sql_prefix``.
    """

    def __init__(
        self, spark: SparkSession, root: str, sql_prefix: str | None = "analytics"
    ) -> None:
        self.spark = spark
        self.root = root
        self.sql_prefix = sql_prefix
        self._runs = Journal(spark, f"{root}/audit/runs")

    def table(self, name: str) -> Table:
        """Return the table handle for a transform or reporting model, whether or not it has been built."""
        spec = MODELS[name]
        path = f"{self.root}/{spec.layer}/{name}"
        return Table(
            self.spark, path, partition_by=spec.partition_by, gather_by=spec.gather_by
        )

    def read(self, name: str) -> DataFrame:
        """Read a stored transform or reporting model. Fails if it was never built."""
        return self.table(name).read()

    def check_results(self) -> Table:
        """Return the table that holds the latest check results."""
        return Table(self.spark, f"{self.root}/audit/check_results")

    def check_record(self, name: str) -> Journal:
        """Return the journal of a model's check results. Each entry includes the inputs the model was built from."""
        return Journal(self.spark, f"{self.root}/audit/checks/{name}")

    def start_run(self, **run_args: Any) -> int:
        """Record the start of a run and return its ID."""
        run_id = self._runs.last()[0] + 1
        self._runs.add(run_id, run_args)
        return run_id

    def last_run(self) -> dict[str, Any]:
        """Return the arguments of the most recently started run."""
        return self._runs.last()[1]

    def publish(self, name: str, df: DataFrame, **metadata: Any) -> DataFrame:
        """Create or replace a model's view or table, and return the published DataFrame."""
        if MODELS[name].layer == STAGING:
            df.createOrReplaceTempView(name)
        else:
            table = self.table(name)
            table.replace(df, **metadata)
            df = table.read()
        self.register([name])
        return df

    def attach(self, models: Models) -> Models:
        """Pin every non-staging model in ``models`` to its table in this warehouse. Fails if any was never built."""
        for spec in MODELS.values():
            if spec.layer != STAGING:
                models.pin(spec.name, self.read(spec.name))
        return models

    def sql_name(self, name: str) -> str:
        """Return the schema-qualified name of a model's persistent view."""
        return f"{self.sql_prefix}_{MODELS[name].layer}.{name}"

    def register(self, names: Iterable[str] = MODELS) -> None:
        """Create or update the published models' SQL views. A new session can call this instead of rebuilding."""
        for name in names if self.sql_prefix else ():
            if query := self._definition(name):
                view_name = self.sql_name(name)
                self.spark.sql(
                    f"create schema if not exists {view_name.rpartition('.')[0]}"
                )
                # Alter an existing view, because replacing it would briefly remove it from the catalog.
                command = (
                    "alter view"
                    if self.spark.catalog.tableExists(view_name)
                    else "create view if not exists"
                )
                self.spark.sql(f"{command} {view_name} as {query}")

    def _definition(self, name: str) -> str | None:
        """Return a model's view query, or None if its table is not built or its source is not accessible from SQL."""
        if view := STAGING_VIEWS.get(name):
            source_query = self.last_run().get("source_queries", {}).get(view.source)
            return source_query and view.as_sql(source_query)
        table = self.table(name)
        return (
            f"select {', '.join(self.read(name).columns)} from ({table.as_sql()})"
            if table.exists()
            else None
        )


def _stored_model_property(name: str) -> cached_property:
    return cached_property(lambda models: models.warehouse.read(name))


def _staging_view_property(name: str, backing_model: str) -> cached_property:
    return cached_property(
        lambda models: models.get(backing_model).select(*STAGING_VIEWS[name].columns)
    )


class StoredModels(Models):
    """Models backed only by a warehouse's tables, each opened on first access.

    The fact and dimension tables retain every staged row and column, so the staging views are derived from them
    without reading any source.
    """

    def __init__(
        self, warehouse: Warehouse, as_of: date, *, store_shared: bool = False
    ) -> None:
        super().__init__(FrameSources({}), as_of, store_shared=store_shared)
        self.warehouse = warehouse

    stg_accounts = _staging_view_property("stg_accounts", "dim_accounts")
    stg_subscriptions = _staging_view_property("stg_subscriptions", "fct_subscriptions")
    stg_feature_usage = _staging_view_property("stg_feature_usage", "fct_feature_usage")
    stg_support_tickets = _staging_view_property(
        "stg_support_tickets", "fct_support_tickets"
    )
    stg_churn_events = _staging_view_property("stg_churn_events", "fct_churn_events")
    dim_accounts = _stored_model_property("dim_accounts")
    fct_subscriptions = _stored_model_property("fct_subscriptions")
    fct_feature_usage = _stored_model_property("fct_feature_usage")
    fct_support_tickets = _stored_model_property("fct_support_tickets")
    fct_churn_events = _stored_model_property("fct_churn_events")
    monthly_subscription_spine = _stored_model_property("monthly_subscription_spine")
    fct_account_health_scorecard = _stored_model_property(
        "fct_account_health_scorecard"
    )
    reporting_mrr_waterfall = _stored_model_property("reporting_mrr_waterfall")
    reporting_mrr_summary = _stored_model_property("reporting_mrr_summary")
    reporting_account_health_summary = _stored_model_property(
        "reporting_account_health_summary"
    )
