"""Enrich churn events with the support tickets that preceded them, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, struct

from tallyfall.functions.frames import union_all
from tallyfall.functions.joins import lookup_join
from tallyfall.incremental.totals import is_batch_applied
from tallyfall.operators.revenue import get_valid_churn_events
from tallyfall.operators.support import aggregate_tickets_before_churn
from tallyfall.sources.keyed_logs import KeyedLog
from tallyfall.streaming.jobs import MergingJob
from tallyfall.streaming.stores import TicketLog, earliest_day

_CHURN_DAY_KEY = ["account_id", "churn_date"]
_TICKET_COLUMNS = (
    "ticket_id",
    "account_id",
    "submitted_at",
    "satisfaction_score",
    "escalation_flag",
)


class TicketsBeforeChurnJob(MergingJob):
    """Maintains one row per valid churn event, with the account's ticket metrics over the lookback window.

    New events are joined to all tickets so far, and existing events only to new tickets, so each pair is
    counted exactly once. Stored events older than the batch's earliest record are not read.
    """

    feeds = ("churn_events", "support_tickets")

    def __init__(
        self, spark: SparkSession, landing_dir: str, root: str, lookback_days: int = 30
    ) -> None:
        super().__init__(spark, landing_dir, root)
        self.lookback_days = lookback_days
        self.tickets = TicketLog(spark, f"{root}/tickets")
        self.events = KeyedLog(spark, f"{root}/events", ["churn_event_id"])

    def apply(self, batch: dict[str, DataFrame], batch_id: int) -> None:
        events = (
            get_valid_churn_events(batch["churn_events"])
            .select("churn_event_id", *_CHURN_DAY_KEY)
            .distinct()
        )
        new_tickets = self.tickets.record(
            batch["support_tickets"].select(*_TICKET_COLUMNS), batch_id
        )
        if not is_batch_applied(self.events, batch_id):
            self.events.append(self._changes(events, new_tickets), batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the enriched churn events."""
        return self.events.read()

    def _changes(self, events: DataFrame, new_tickets: DataFrame) -> DataFrame:
        if not self.events.exists():
            return self._enriched(events, new_tickets)
        batch_dates = union_all(
            [events, new_tickets.selectExpr("date(submitted_at) as churn_date")]
        )
        min_date = earliest_day(batch_dates, "churn_date")
        existing_events = self.events.read(among=col("churn_date") >= min_date)
        logged_tickets = self.tickets.since(date_sub(min_date, self.lookback_days))
        new_events = events.join(existing_events, "churn_event_id", "left_anti")
        return union_all(
            [
                self._enriched(new_events, logged_tickets),
                self._revised(existing_events, new_tickets),
            ]
        )

    def _enriched(self, new_events: DataFrame, all_tickets: DataFrame) -> DataFrame:
        totals = aggregate_tickets_before_churn(
            new_events, all_tickets, self.lookback_days
        )
        enriched = lookup_join(
            new_events, totals, _CHURN_DAY_KEY, spread_by="churn_event_id"
        )
        filled = enriched.fillna(0, ["ticket_count", "escalation_count"])
        return filled.select("churn_event_id", *totals.columns)

    def _revised(self, existing_events: DataFrame, new_tickets: DataFrame) -> DataFrame:
        totals = aggregate_tickets_before_churn(
            existing_events, new_tickets, self.lookback_days
        )
        deltas = totals.select(*_CHURN_DAY_KEY, struct("*").alias("added"))
        return lookup_join(
            existing_events, deltas, _CHURN_DAY_KEY, "inner", spread_by="churn_event_id"
        ).selectExpr(
            "churn_event_id",
            *_CHURN_DAY_KEY,
            "ticket_count + added.ticket_count as ticket_count",
            "escalation_count + added.escalation_count as escalation_count",
            "least(lowest_satisfaction, added.lowest_satisfaction) as lowest_satisfaction",
            "greatest(last_submitted_at, added.last_submitted_at) as last_submitted_at",
        )
