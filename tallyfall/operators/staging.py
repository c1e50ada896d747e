"""Staging models: one per source, with its declared columns. Values are not cleaned in this layer."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfall.functions.repeats import split_duplicate_candidates
from tallyfall.sources.schemas import RECORD_COLUMNS
from tallyfall.sources.scratch import materialize

USAGE_COLUMNS = tuple(RECORD_COLUMNS["feature_usage"])

_USAGE_TIE_BREAKERS = tuple(
    name for name in USAGE_COLUMNS if name not in ("usage_id", "usage_date")
)
_USAGE_ORDER = ", ".join(
    f"{column} nulls last" for column in ("usage_date desc", *_USAGE_TIE_BREAKERS)
)
_IS_ACTIVE = "coalesce(end_date is null and not is_trial, false)"


@dataclass(frozen=True)
class StagingView:
    """A source's staged ``columns`` as SQL expressions, usable for both DataFrames and persistent views."""

    source: str
    columns: dict[str, str]

    def of(self, raw_df: DataFrame) -> DataFrame:
        """Apply the view to a raw DataFrame."""
        return raw_df.selectExpr(*self._projection())

    def settled(self, raw_df: DataFrame) -> DataFrame:
        """Apply the view and materialize any expensive steps, so that reads need only a scan and no shuffle."""
        return self.of(raw_df)

    def as_sql(self, query: str) -> str:
        """Return the SQL that applies the view to the raw rows from ``query``."""
        return f"select {', '.join(self._projection())} from ({query})"

    def _projection(self) -> list[str]:
        return [
            name if expr == name else f"{expr} as {name}"
            for name, expr in self.columns.items()
        ]


class _DeduplicatedUsageView(StagingView):
    """Staging view that deduplicates usage records by ``usage_id``."""

    def of(self, raw_df: DataFrame) -> DataFrame:
        return stage_feature_usage(raw_df)

    def settled(self, raw_df: DataFrame) -> DataFrame:
        """Deduplicate and materialize only the duplicate candidates. Unique rows are read from the source."""
        unique_rows, duplicate_candidates = split_duplicate_candidates(
            raw_df.select(*USAGE_COLUMNS), "usage_id"
        )
        return unique_rows.unionByName(
            materialize(self.of(duplicate_candidates), "valid-deliveries")
        )

    def as_sql(self, query: str) -> str:
        """Deduplicate with an aggregate so count-only queries read just the ids. A window would read every column."""
        dedup_query = f"select usage_id, min({_usage_precedence_sql()}) as valid from ({query}) group by usage_id"
        value_exprs = ", ".join(
            f"valid.value_{n} as {name}"
            for n, name in enumerate(_USAGE_TIE_BREAKERS, start=1)
        )
        date_expr = "date_from_unix_date(-valid.value_0) as usage_date"
        return super().as_sql(
            f"select usage_id, {date_expr}, {value_exprs} from ({dedup_query})"
        )


def _declared(source: str, **aliases: str) -> dict[str, str]:
    return {aliases.get(name, name): name for name in RECORD_COLUMNS[source]}


STAGING_VIEWS = {
    "stg_accounts": StagingView(
        "accounts",
        _declared("accounts", plan_tier="initial_plan_tier", seats="initial_seats"),
    ),
    "stg_subscriptions": StagingView(
        "subscriptions", {**_declared("subscriptions"), "is_active": _IS_ACTIVE}
    ),
    "stg_feature_usage": _DeduplicatedUsageView(
        "feature_usage", _declared("feature_usage")
    ),
    "stg_support_tickets": StagingView("support_tickets", _declared("support_tickets")),
    "stg_churn_events": StagingView("churn_events", _declared("churn_events")),
}


def stage_accounts(accounts: DataFrame) -> DataFrame:
    """Stage accounts, renaming the signup plan and seats to distinguish them from the subscription columns."""
    return STAGING_VIEWS["stg_accounts"].of(accounts)


def is_active() -> Column:
    """Return a predicate for subscriptions where ``is_trial`` is false and no end date is set, even a future one."""
    return F.expr(_IS_ACTIVE)


def stage_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Stage subscriptions, adding ``is_active``."""
    return STAGING_VIEWS["stg_subscriptions"].of(subscriptions)


def stage_feature_usage(usage: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate usage by ``usage_id``, keeping the row with the latest date and any ``extra_columns``.

    The other usage columns break ties, so the result does not depend on arrival order. Spark also applies the
    rank limit before the shuffle, so each task shuffles only one row even for a heavily duplicated id.
    """
    ranked = usage.withColumn(
        "_rank",
        F.expr(f"row_number() over (partition by usage_id order by {_USAGE_ORDER})"),
    )
    return ranked.filter("_rank = 1").select(*USAGE_COLUMNS, *extra_columns)


def usage_precedence(prefix: str = "") -> Column:
    """Return a sort key matching the order in ``stage_feature_usage``: the row with the smallest key is kept."""
    return F.expr(_usage_precedence_sql(prefix))


def _usage_precedence_sql(prefix: str = "") -> str:
    sort_exprs = [
        f"-unix_date({prefix}usage_date)",
        *(prefix + name for name in _USAGE_TIE_BREAKERS),
    ]
    struct_fields = (
        f"{expr} is null as missing_{n}, {expr} as value_{n}"
        for n, expr in enumerate(sort_exprs)
    )
    return f"struct({', '.join(struct_fields)})"


def stage_support_tickets(tickets: DataFrame) -> DataFrame:
    """Stage support tickets without deduplicating them."""
    return STAGING_VIEWS["stg_support_tickets"].of(tickets)


def stage_churn_events(events: DataFrame) -> DataFrame:
    """Stage churn events without deduplicating them."""
    return STAGING_VIEWS["stg_churn_events"].of(events)
