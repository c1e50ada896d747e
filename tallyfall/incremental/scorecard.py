"""The full health scorecard, recomputed only for account-months whose usage or tickets changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyfall.functions.dates import trunc_to_month
from tallyfall.functions.frames import union_all
from tallyfall.functions.joins import lookup_join
from tallyfall.functions.numbers import seconds_to_minutes
from tallyfall.incremental.totals import RunningTotals
from tallyfall.incremental.usage import IncrementalUsageFact
from tallyfall.operators.health import score_signals, aggregate_support_signals
from tallyfall.operators.revenue import ACCOUNT_MONTH_KEY
from tallyfall.sources.scratch import materialize
from tallyfall.sources.tables import Table

# Maps each usage total in the scorecard to the SQL expression for one record's contribution.
_USAGE_TOTAL_EXPRS = {
    "feature_events": "1",
    "total_usage_count": "usage_count",
    "total_error_count": "error_count",
    "beta_feature_events": "is_beta_feature",
    "usage_seconds": "usage_duration_secs",
}

HAS_SIGNALS_FILTER = "feature_events > 0 or support_tickets_count > 0"


def compute_usage_deltas(changes_df: DataFrame) -> DataFrame:
    """Return signed deltas keyed by account and month: positive for new usage rows, negative for replaced rows."""

    def to_signed_deltas(usage_df: DataFrame, sign: int) -> DataFrame:
        delta_cols = (
            F.expr(f"{sign} * bigint({expr}) as {name}")
            for name, expr in _USAGE_TOTAL_EXPRS.items()
        )
        return usage_df.select(
            "account_id",
            trunc_to_month("usage_date").alias("report_month"),
            *delta_cols,
        )

    return union_all(
        [
            to_signed_deltas(changes_df, 1),
            to_signed_deltas(changes_df.select("replaces.*"), -1),
        ]
    )


class IncrementalScorecard:
    """A scorecard maintained from the usage and ticket facts. Ticket rows must carry the ``revision`` that added them.

    Usage totals are updated with deltas from the changed records. Support signals are not all additive, so they
    are recomputed from the tickets of the affected account-months.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._totals = RunningTotals(
            spark, path, ACCOUNT_MONTH_KEY, present=HAS_SIGNALS_FILTER
        )
        self.table = self._totals.table

    def refresh(self, usage: IncrementalUsageFact, tickets: Table) -> None:
        """Apply the changes written to both fact tables since the last successful refresh."""
        checkpoint = self.table.notes()
        versions = {"usage": usage.table.version(), "tickets": tickets.version()}
        tickets_df = tickets.read().withColumn("report_month", col("ticket_month"))
        new_tickets_df = tickets_df.filter(
            col("revision") > checkpoint.get("tickets", 0)
        ).select(*ACCOUNT_MONTH_KEY)
        changes_df = union_all(
            [
                compute_usage_deltas(usage.changed_after(checkpoint.get("usage", 0))),
                new_tickets_df,
            ]
        )
        deltas_df = (
            changes_df.filter("account_id is not null")
            .groupBy(*ACCOUNT_MONTH_KEY)
            .sum(*_USAGE_TOTAL_EXPRS)
        )
        deltas_df, affected_tickets_df = (
            deltas_df.toDF(*ACCOUNT_MONTH_KEY, *_USAGE_TOTAL_EXPRS),
            tickets_df,
        )
        # On the initial load all tickets are new, so no filtering is needed.
        if checkpoint:
            deltas_df = materialize(deltas_df, "scorecard-changes")
            affected_tickets_df = lookup_join(
                tickets_df,
                deltas_df,
                ACCOUNT_MONTH_KEY,
                "left_semi",
                spread_by="ticket_id",
            )

        def compute_scores(totals_df: DataFrame) -> DataFrame:
            usage_df = totals_df.withColumn(
                "total_usage_duration_mins", seconds_to_minutes(col("usage_seconds"))
            )
            return score_signals(
                usage_df, aggregate_support_signals(affected_tickets_df), how="left"
            )

        self._totals.add(deltas_df, sum(versions.values()), compute_scores, **versions)

    def read(self) -> DataFrame:
        """Return the current scorecard."""
        return self._totals.read().drop("usage_seconds")
