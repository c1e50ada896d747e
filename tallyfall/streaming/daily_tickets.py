"""Daily ticket volume and escalations from the ticket stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_dt_interval

from tallyfall.functions.frames import coalesce_unknown
from tallyfall.incremental.totals import RunningTotals, is_batch_applied
from tallyfall.operators.health import is_low_rating
from tallyfall.sources.tables import Table
from tallyfall.streaming.jobs import MergingJob
from tallyfall.streaming.stores import TicketLog


class DailyTicketsJob(MergingJob):
    """Counts deduplicated tickets by submission date and priority.

    A ticket loaded more than ``late_after`` after submission is counted only as late and is written to
    ``late_tickets``. Unlike a watermark, this rule does not depend on the arrival order of other tickets.
    """

    feeds = ("support_tickets",)

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        root: str,
        late_after: timedelta = timedelta(hours=168),
    ) -> None:
        super().__init__(spark, landing_dir, root)
        self.late_after = late_after
        self.tickets = TicketLog(spark, f"{root}/tickets")
        self.late_tickets = Table(spark, f"{root}/late_tickets")
        self.days = RunningTotals(spark, f"{root}/days", ["ticket_date", "priority"])

    def apply(self, batch: dict[str, DataFrame], batch_id: int) -> None:
        allowed_lateness = make_dt_interval(secs=lit(self.late_after.total_seconds()))
        is_late = col("loaded_at") > col("submitted_at") + allowed_lateness
        count_conditions = {
            "ticket_count": ~is_late,
            "escalation_count": ~is_late & col("escalation_flag"),
            "low_satisfaction_tickets": ~is_late & is_low_rating("satisfaction_score"),
            "late_tickets": is_late,
        }
        new_tickets = self.tickets.record(batch["support_tickets"], batch_id)
        deltas = new_tickets.select(
            col("submitted_at").cast("date").alias("ticket_date"),
            coalesce_unknown("priority"),
            *(
                condition.cast("int").alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        self.days.add(deltas, batch_id)
        if not is_batch_applied(self.late_tickets, batch_id):
            self.late_tickets.append(new_tickets.filter(is_late), batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return one row per date and priority with at least one ticket."""
        return self.days.read()
