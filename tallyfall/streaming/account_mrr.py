"""Streaming aggregation of active MRR per account from subscription updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyfall.functions.frames import union_all
from tallyfall.functions.numbers import MONEY_TYPE
from tallyfall.incremental.subscriptions import SubscriptionState
from tallyfall.incremental.totals import RunningTotals
from tallyfall.operators.staging import is_active
from tallyfall.streaming.jobs import MergingJob


class AccountMrrJob(MergingJob):
    """Maintains active subscriptions, MRR and seats per account, initialized from a ``subscriptions`` snapshot.

    Each update retracts the contribution of the subscription's previous state and adds that of the new
    state, so large accounts never need to be reaggregated.
    """

    feeds = ("subscription_updates",)

    def __init__(
        self, spark: SparkSession, landing_dir: str, root: str, subscriptions: DataFrame
    ) -> None:
        super().__init__(spark, landing_dir, root)
        self.subscriptions = subscriptions
        self.state = SubscriptionState(spark, f"{root}/subscriptions")
        self.accounts = RunningTotals(
            spark,
            f"{root}/accounts",
            ["account_id"],
            present="active_subscriptions > 0",
        )

    def writer(self, streams: dict[str, DataFrame]) -> DataStreamWriter:
        self.state.initialize(self.subscriptions)
        self._update_totals()
        return super().writer(streams)

    def apply(self, batch: dict[str, DataFrame], batch_id: int) -> None:
        self.state.apply(batch["subscription_updates"])
        self._update_totals()

    def read(self) -> DataFrame:
        """Return one row per account with an active subscription."""
        return self.accounts.read()

    def _update_totals(self) -> None:
        """Apply unprocessed subscription state revisions to the running totals."""
        changed = self.state.changed_after(
            self.accounts.table.notes().get("batch_id", 0)
        )
        deltas = union_all(
            [
                _compute_signed_contributions(changed, 1),
                _compute_signed_contributions(changed.select("replaces.*"), -1),
            ]
        )
        self.accounts.add(deltas, self.state.revision(), _cast_mrr_to_money)


def _compute_signed_contributions(subscriptions: DataFrame, sign: int) -> DataFrame:
    return subscriptions.filter(is_active() & isnotnull("account_id")).select(
        "account_id",
        lit(sign).alias("active_subscriptions"),
        (col("mrr_amount") * sign).alias("active_mrr"),
        (col("seats").cast("bigint") * sign).alias("active_seats"),
    )


def _cast_mrr_to_money(totals: DataFrame) -> DataFrame:
    return totals.withColumn("active_mrr", col("active_mrr").cast(MONEY_TYPE))
