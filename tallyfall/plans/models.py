"""Compose the operators into models, each exposed as a lazy DataFrame over one set of sources."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from tallyfall.operators import (
    accounts,
    churn_analysis,
    facts,
    health,
    revenue,
    spine,
    staging,
)
from tallyfall.plans.catalog import MODELS
from tallyfall.sources.raw import Sources
from tallyfall.sources.scratch import materialize


class Models:
    """The published models and their shared intermediate results, as of a given date.

    Only the sources that a requested model needs are opened. After ``pin`` binds a model to its stored
    table, models that have not been requested yet read that table instead of recomputing it.

    Set ``store_shared`` in jobs that write several models. Small shared results that require large
    shuffles are then materialized in the scratch directory on first access.
    """

    def __init__(
        self, sources: Sources, as_of: date, *, store_shared: bool = False
    ) -> None:
        self.sources = sources
        self.as_of = as_of
        self._store_shared = store_shared
        self._raw: dict[str, DataFrame] = {}
        self._settled: set[str] = set()

    def raw(self, name: str) -> DataFrame:
        """Return a raw source table by name."""
        if name not in self._raw:
            self._raw[name] = self.sources.read(name)
        return self._raw[name]

    def get(self, name: str) -> DataFrame:
        """Return a published model by name."""
        return getattr(self, MODELS[name].name)

    def pin(self, name: str, df: DataFrame) -> None:
        """Use ``df`` for all subsequent reads of the named model."""
        setattr(self, MODELS[name].name, df)

    def settle(self, name: str) -> None:
        """Precompute an ``is_costly`` view once for all subsequent reads. This is a no-op for other models."""
        if MODELS[name].is_costly and name not in self._settled:
            view = staging.STAGING_VIEWS[name]
            self.pin(name, view.settled(self.raw(view.source)))
            self._settled.add(name)

    @cached_property
    def stg_accounts(self) -> DataFrame:
        return staging.stage_accounts(self.raw("accounts"))

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return staging.stage_subscriptions(self.raw("subscriptions"))

    @cached_property
    def stg_feature_usage(self) -> DataFrame:
        return staging.stage_feature_usage(self.raw("feature_usage"))

    @cached_property
    def stg_support_tickets(self) -> DataFrame:
        return staging.stage_support_tickets(self.raw("support_tickets"))

    @cached_property
    def stg_churn_events(self) -> DataFrame:
        return staging.stage_churn_events(self.raw("churn_events"))

    @cached_property
    def dim_accounts(self) -> DataFrame:
        return accounts.build_account_dimension(
            self.stg_accounts, self.stg_subscriptions, self.stg_churn_events, self.as_of
        )

    @cached_property
    def fct_subscriptions(self) -> DataFrame:
        return facts.build_subscription_fact(
            self.stg_subscriptions, self.stg_accounts, self.as_of
        )

    @cached_property
    def fct_feature_usage(self) -> DataFrame:
        return facts.build_usage_fact(
            self.stg_feature_usage, self.stg_subscriptions, self.raw("feature_usage")
        )

    @cached_property
    def fct_support_tickets(self) -> DataFrame:
        return facts.build_ticket_fact(self.stg_support_tickets)

    @cached_property
    def fct_churn_events(self) -> DataFrame:
        return facts.build_churn_fact(self.stg_churn_events, self.stg_accounts)

    @cached_property
    def paid_terms(self) -> DataFrame:
        return spine.paid_terms(self.stg_subscriptions, self.as_of)

    @cached_property
    def monthly_subscription_spine(self) -> DataFrame:
        return spine.build_monthly_spine(self.paid_terms)

    @cached_property
    def mrr_steps(self) -> DataFrame:
        return self._shared(revenue.mrr_steps(self.paid_terms), "mrr-steps")

    @cached_property
    def account_monthly_mrr(self) -> DataFrame:
        return revenue.account_monthly_mrr(self.paid_terms, self.mrr_steps)

    @cached_property
    def mrr_movements(self) -> DataFrame:
        return revenue.mrr_movements(
            self.paid_terms, self.stg_churn_events, self.mrr_steps
        )

    @cached_property
    def monthly_ending_mrr(self) -> DataFrame:
        return revenue.monthly_ending_mrr(
            self.monthly_subscription_spine, self.paid_terms, self.mrr_steps
        )

    @cached_property
    def fct_account_health_scorecard(self) -> DataFrame:
        return health.build_health_scorecard(
            self.fct_feature_usage, self.fct_support_tickets
        )

    @cached_property
    def churn_root_cause(self) -> DataFrame:
        root_causes_df = churn_analysis.churn_root_cause(
            self.stg_churn_events, self.fct_account_health_scorecard
        )
        return self._shared(root_causes_df, "root-causes")

    @cached_property
    def reporting_mrr_waterfall(self) -> DataFrame:
        return revenue.build_mrr_waterfall(self.mrr_movements)

    @cached_property
    def reporting_mrr_summary(self) -> DataFrame:
        return revenue.summarize_mrr(
            self.reporting_mrr_waterfall, self.monthly_ending_mrr
        )

    @cached_property
    def reporting_account_health_summary(self) -> DataFrame:
        return health.summarize_health(self.fct_account_health_scorecard)

    def _shared(self, df: DataFrame, label: str) -> DataFrame:
        return materialize(df, label) if self._store_shared else df
