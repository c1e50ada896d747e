"""Account health scores, updated incrementally from the usage and ticket streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyfall.functions.dates import trunc_to_month
from tallyfall.functions.frames import union_all
from tallyfall.functions.numbers import rounded_mean
from tallyfall.incremental.scorecard import HAS_SIGNALS_FILTER, compute_usage_deltas
from tallyfall.incremental.totals import RunningTotals
from tallyfall.incremental.usage import IncrementalUsageFact
from tallyfall.operators.health import score_health
from tallyfall.operators.revenue import ACCOUNT_MONTH_KEY
from tallyfall.streaming.jobs import MergingJob
from tallyfall.streaming.stores import TicketLog


class ScorecardJob(MergingJob):
    """Maintains running totals per account-month and recomputes the scores affected by each batch.

    A corrected usage record retracts its previous version's contribution, even from a different account-month.
    """

    feeds = ("feature_usage", "support_tickets")

    def __init__(
        self, spark: SparkSession, landing_dir: str, root: str, subscriptions: DataFrame
    ) -> None:
        super().__init__(spark, landing_dir, root)
        self.subscriptions = subscriptions
        self.usage = IncrementalUsageFact(spark, f"{root}/usage")
        self.tickets = TicketLog(spark, f"{root}/tickets")
        self.scorecard = RunningTotals(
            spark, f"{root}/scorecard", ACCOUNT_MONTH_KEY, present=HAS_SIGNALS_FILTER
        )

    def apply(self, batch: dict[str, DataFrame], batch_id: int) -> None:
        self.usage.merge(batch["feature_usage"], self.subscriptions, batch_id)
        changed_usage = self.usage.changed_after(
            self.scorecard.table.notes().get("usage", 0)
        )
        batch_tickets = batch["support_tickets"]
        new_tickets = self.tickets.record(
            batch_tickets.select("ticket_id", "account_id", "submitted_at"), batch_id
        )
        deltas = [
            compute_usage_deltas(changed_usage).drop(
                "beta_feature_events", "usage_seconds"
            ),
            _compute_ticket_deltas(new_tickets, "1 as support_tickets_count"),
            _compute_ticket_deltas(
                batch_tickets,
                "int(escalation_flag) as escalation_count",
                "satisfaction_score as rating_total",
                "int(satisfaction_score is not null) as rating_count",
            ),
        ]
        account_deltas = union_all(deltas).filter("account_id is not null")
        self.scorecard.add(
            account_deltas, batch_id, _score_totals, usage=self.usage.table.version()
        )

    def read(self) -> DataFrame:
        """Return one row per account-month with usage or tickets."""
        return self.scorecard.read().drop(
            "rating_total", "rating_count", "avg_satisfaction_score"
        )


def _compute_ticket_deltas(tickets: DataFrame, *measures: str) -> DataFrame:
    return tickets.select(
        "account_id",
        trunc_to_month("submitted_at").alias("report_month"),
        *map(expr, measures),
    )


def _score_totals(totals: DataFrame) -> DataFrame:
    avg_rating = rounded_mean(col("rating_total"), col("rating_count"), 2)
    return score_health(totals.withColumn("avg_satisfaction_score", avg_rating))
