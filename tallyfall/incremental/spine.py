"""The monthly spine, refreshed incrementally as subscriptions change and the reporting date advances."""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnull, lit, when

from tallyfall.functions.dates import month_start
from tallyfall.functions.frames import union_all
from tallyfall.incremental.subscriptions import SubscriptionState
from tallyfall.operators.spine import build_monthly_spine, paid_terms
from tallyfall.sources.keyed_logs import KeyedLog


class IncrementalSpine:
    """A monthly spine maintained from the subscription state table.

    The spine checkpoints the state revision and as-of date it reflects, so a refresh after an interruption
    resumes from that checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.state = SubscriptionState(spark, f"{root}/subscriptions")
        self.table = KeyedLog(
            spark,
            f"{root}/spine",
            ["subscription_id"],
            present="report_month is not null",
            by_key=True,
        )

    def initialize(self, subscriptions: DataFrame, as_of: date) -> None:
        """Create the state and spine tables from the extract if they do not exist."""
        self.state.initialize(subscriptions)
        if not self.table.exists():
            self.table.append(
                _build_spine_rows(paid_terms(self.state.read(), as_of)),
                **self._progress(as_of),
            )

    def refresh(self, updates: DataFrame, as_of: date, **metadata: Any) -> None:
        """Rebuild changed subscriptions and append new months for open-ended ones, without reading any spine rows.

        ``as_of`` never moves backwards, so replaying an older refresh is safe. ``metadata`` goes to the state table.
        """
        checkpoint = self.table.notes()
        last_as_of = date.fromisoformat(checkpoint["as_of"])
        as_of = max(as_of, last_as_of)
        self.state.apply(updates, **metadata)

        states_df = self.state.read()
        has_changed = col("stored_in") > checkpoint["revision"]
        incremental_start = greatest("starts", lit(month_start(last_as_of, 1)))
        terms_df = paid_terms(states_df.filter(has_changed | isnull("end_date")), as_of)
        pending_df = terms_df.withColumn(
            "starts", when(has_changed, col("starts")).otherwise(incremental_start)
        )
        # A tombstone (null month) supersedes the old rows even if the subscription no longer covers any month.
        tombstones_df = states_df.filter(has_changed).selectExpr(
            "subscription_id", "stored_in as revision"
        )
        self.table.append(
            union_all([_build_spine_rows(pending_df), tombstones_df]),
            **self._progress(as_of),
        )

    def read(self) -> DataFrame:
        """Return the current spine."""
        return self.table.read()

    def _progress(self, as_of: date) -> dict[str, int | str]:
        return {"revision": self.state.revision(), "as_of": as_of.isoformat()}


def _build_spine_rows(terms_df: DataFrame) -> DataFrame:
    """Build spine rows with their state's revision, so months appended later do not supersede earlier ones."""
    return build_monthly_spine(terms_df, "stored_in as revision")
