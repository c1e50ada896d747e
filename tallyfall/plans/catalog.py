"""Catalog of the fifteen published models, with their layers, dependencies, partitioning and checks."""

from collections.abc import Iterable
from dataclasses import dataclass

from tallyfall.operators.checks import (
    AcceptedValues,
    Check,
    NoNegativeMrr,
    NotNull,
    Relationship,
    Unique,
    WaterfallBalances,
)
from tallyfall.operators.facts import SPEED_TIERS, SUBSCRIPTION_STATUSES
from tallyfall.operators.health import HEALTH_TIERS
from tallyfall.operators.revenue import MOVEMENT_TYPES

STAGING = "staging"
TRANSFORM = "transform"
REPORTING = "reporting"

# Accepted values for the categorical source columns.
INDUSTRIES = ("DevTools", "EdTech", "FinTech", "HealthTech", "Cybersecurity")
PLAN_TIERS = ("Basic", "Pro", "Enterprise")
BILLING_FREQUENCIES = ("monthly", "annual")
PRIORITIES = ("low", "medium", "high", "urgent")


@dataclass(frozen=True)
class ModelSpec:
    """The definition of a published model. It is built after its ``parents`` and may read them and their ancestors.

    A job that reads an ``is_costly`` view more than once precomputes it first; see ``Models.settle``.
    """

    name: str
    layer: str
    checks: tuple[Check, ...]
    parents: tuple[str, ...] = ()
    partition_by: str | None = None
    gather_by: str | None = None
    is_costly: bool = False

    @property
    def materialization(self) -> str:
        """The materialization type: ``view`` for staging models and ``table`` for all others."""
        return "view" if self.layer == STAGING else "table"


def _primary_key_checks(column: str) -> tuple[Check, Check]:
    return Unique(column), NotNull(column)


_ACCOUNT_FOREIGN_KEY_CHECKS = (
    NotNull("account_id"),
    Relationship("account_id", parent="stg_accounts"),
)

STAGING_MODELS = (
    ModelSpec(
        "stg_accounts",
        STAGING,
        checks=(
            *_primary_key_checks("account_id"),
            AcceptedValues("industry", INDUSTRIES),
            AcceptedValues("initial_plan_tier", PLAN_TIERS),
        ),
    ),
    ModelSpec(
        "stg_subscriptions",
        STAGING,
        checks=(
            *_primary_key_checks("subscription_id"),
            *_ACCOUNT_FOREIGN_KEY_CHECKS,
            AcceptedValues("plan_tier", PLAN_TIERS),
            AcceptedValues("billing_frequency", BILLING_FREQUENCIES),
            NotNull("mrr_amount"),
        ),
    ),
    ModelSpec(
        "stg_feature_usage",
        STAGING,
        checks=(*_primary_key_checks("usage_id"), NotNull("subscription_id")),
        is_costly=True,
    ),
    ModelSpec(
        "stg_support_tickets",
        STAGING,
        checks=(
            *_primary_key_checks("ticket_id"),
            NotNull("account_id"),
            AcceptedValues("priority", PRIORITIES),
        ),
    ),
    ModelSpec(
        "stg_churn_events",
        STAGING,
        checks=(*_primary_key_checks("churn_event_id"), *_ACCOUNT_FOREIGN_KEY_CHECKS),
    ),
)

_FACTS = (
    ModelSpec(
        "dim_accounts",
        TRANSFORM,
        checks=_primary_key_checks("account_id"),
        parents=("stg_accounts", "stg_subscriptions", "stg_churn_events"),
    ),
    ModelSpec(
        "fct_subscriptions",
        TRANSFORM,
        checks=(
            *_primary_key_checks("subscription_id"),
            AcceptedValues("subscription_status", SUBSCRIPTION_STATUSES),
        ),
        parents=("stg_subscriptions", "stg_accounts"),
    ),
    ModelSpec(
        "fct_feature_usage",
        TRANSFORM,
        checks=_primary_key_checks("usage_id"),
        parents=("stg_feature_usage", "stg_subscriptions"),
    ),
    ModelSpec(
        "fct_support_tickets",
        TRANSFORM,
        checks=(
            *_primary_key_checks("ticket_id"),
            AcceptedValues("resolution_speed_tier", SPEED_TIERS),
        ),
        parents=("stg_support_tickets",),
    ),
    ModelSpec(
        "fct_churn_events",
        TRANSFORM,
        checks=_primary_key_checks("churn_event_id"),
        parents=("stg_churn_events", "stg_accounts"),
    ),
    ModelSpec(
        "monthly_subscription_spine",
        TRANSFORM,
        checks=(NotNull("subscription_id"), NotNull("report_month"), NoNegativeMrr()),
        parents=("stg_subscriptions",),
        partition_by="report_month",
        # A subscription's monthly rows differ in only one value, so they compress well when shuffled together.
        gather_by="year(report_month)",
    ),
)

_SCORECARD = ModelSpec(
    "fct_account_health_scorecard",
    TRANSFORM,
    checks=(
        NotNull("account_id"),
        NotNull("report_month"),
        AcceptedValues("health_tier", HEALTH_TIERS),
    ),
    parents=("fct_feature_usage", "fct_support_tickets"),
    partition_by="report_month",
)

# The waterfall is gated on the spine's checks, but reads the underlying paid terms, which have far fewer rows.
_WATERFALL = ModelSpec(
    "reporting_mrr_waterfall",
    REPORTING,
    checks=(
        NotNull("report_month"),
        NotNull("movement_type"),
        AcceptedValues("movement_type", MOVEMENT_TYPES),
        NotNull("account_count"),
    ),
    parents=("monthly_subscription_spine", "fct_churn_events"),
)

_HEALTH_SUMMARY = ModelSpec(
    "reporting_account_health_summary",
    REPORTING,
    checks=_primary_key_checks("report_month"),
    parents=("fct_account_health_scorecard",),
)

_MRR_SUMMARY = ModelSpec(
    "reporting_mrr_summary",
    REPORTING,
    checks=(*_primary_key_checks("report_month"), WaterfallBalances()),
    parents=("reporting_mrr_waterfall", "monthly_subscription_spine"),
)

# Models in the same stage depend only on earlier stages and are built in parallel.
BUILD_STAGES = (
    STAGING_MODELS,
    _FACTS,
    (_SCORECARD,),
    (_WATERFALL, _HEALTH_SUMMARY),
    (_MRR_SUMMARY,),
)

MODELS = {spec.name: spec for stage in BUILD_STAGES for spec in stage}


def with_ancestors(names: Iterable[str]) -> set[str]:
    """Return the given model names and those of all their upstream dependencies."""
    return {
        model_name
        for name in names
        for model_name in (name, *with_ancestors(MODELS[name].parents))
    }
