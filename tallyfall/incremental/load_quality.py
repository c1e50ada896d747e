"""Incrementally maintained history of daily load quality metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfall.functions.dates import timestamp_ntz_literal
from tallyfall.functions.frames import prepend_literal_columns, union_all
from tallyfall.operators.checks import ModelLookup
from tallyfall.operators.monitoring import get_first_load_dates, compute_load_quality
from tallyfall.session import run_in_parallel
from tallyfall.sources.keyed_logs import KeyedLog
from tallyfall.sources.raw import get_incremental_rows
from tallyfall.sources.schemas import get_id_column

# Maps each event feed to the parent table it references.
FEED_PARENTS = {
    "feature_usage": "subscriptions",
    "support_tickets": "accounts",
    "churn_events": "accounts",
}


class LoadQualityHistory:
    """Quality metrics with one row per feed and load date. Reprocessing a date replaces its rows.

    Duplicates are detected using a persisted index of each id's first load date, so a run reads
    and shuffles only the loads in its own date range.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedLog(spark, f"{path}/days", ["source_name", "load_date"])
        self._first_seen = {
            name: KeyedLog(spark, f"{path}/ids/{name}", [get_id_column(name)])
            for name in FEED_PARENTS
        }

    def record(
        self,
        read_raw: ModelLookup,
        start_date: date | None = None,
        end_date: date | None = None,
    ) -> None:
        """Compute and store metrics for an inclusive range of load dates, defaulting to all dates."""

        def compute_feed_metrics(name: str) -> DataFrame:
            feed_df = read_raw(name)
            parent = FEED_PARENTS[name]
            if end_date:
                feed_df = feed_df.filter(
                    col("loaded_at")
                    < timestamp_ntz_literal(end_date + timedelta(days=1))
                )
            first_seen_df = self._note_new_ids(name, feed_df)
            if end_date:
                first_seen_df = first_seen_df.filter(col("load_date") <= end_date)
            if start_date:
                feed_df = feed_df.filter(
                    col("loaded_at") >= timestamp_ntz_literal(start_date)
                )
                first_seen_df = first_seen_df.filter(col("load_date") >= start_date)
            return prepend_literal_columns(
                compute_load_quality(
                    feed_df, first_seen_df, get_id_column(parent), read_raw(parent)
                ),
                source_name=name,
            )

        self.table.append(
            union_all(
                run_in_parallel(self.table.spark, compute_feed_metrics, FEED_PARENTS)
            )
        )

    def read(self) -> DataFrame:
        """Return the load quality history."""
        return self.table.read()

    def _note_new_ids(self, name: str, feed_df: DataFrame) -> DataFrame:
        """Append newly loaded ids to the feed's first-seen index and return the full index."""
        id_index = self._first_seen[name]
        id_col = get_id_column(name)
        new_rows_df, watermark = get_incremental_rows(
            feed_df, id_index.notes().get("loaded_through")
        )
        new_ids_df = get_first_load_dates(new_rows_df, id_col)
        if id_index.exists():
            new_ids_df = new_ids_df.join(
                id_index.entries(for_keys=new_rows_df), id_col, "left_anti"
            )
        id_index.append(new_ids_df, loaded_through=watermark)
        return id_index.entries()
