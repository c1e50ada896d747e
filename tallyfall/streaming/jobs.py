"""Base classes for streaming jobs that read from landing directories."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyfall.functions.frames import union_all
from tallyfall.sources.schemas import STORED_COLUMNS, to_ddl

# By default, Spark ignores files more than a week older than the newest one, which can skip restored files.
# Raising maxFileAge means Spark tracks every file name indefinitely, so prefer fewer, larger files.
_UNBOUNDED_AGE = "36500d"


class StreamJob(ABC):
    """Reads ``feeds`` from ``<landing_dir>/<feed>`` and stores its tables and checkpoint under ``root``.

    The tables and checkpoint must be kept together. A new job with the same root resumes from the checkpoint.
    """

    feeds: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, landing_dir: str, root: str) -> None:
        self.spark = spark
        self.landing_dir = landing_dir
        self.root = root

    def start(
        self, every: str = "1 minute", max_files_per_trigger: int = 10_000
    ) -> StreamingQuery:
        """Start and return a query that runs on a processing-time trigger until stopped."""
        return (
            self._checkpointed(max_files_per_trigger)
            .trigger(processingTime=every)
            .start()
        )

    def catch_up(self, max_files_per_trigger: int = 10_000) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self._checkpointed(max_files_per_trigger).trigger(
            availableNow=True
        ).start().awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    @abstractmethod
    def writer(self, streams: dict[str, DataFrame]) -> DataStreamWriter:
        """Configure the sink for the input streams, which are keyed by feed name."""

    def _checkpointed(self, max_files_per_trigger: int) -> DataStreamWriter:
        streams = {
            feed: self.spark.readStream.schema(to_ddl(STORED_COLUMNS[feed]))
            .options(
                maxFilesPerTrigger=max_files_per_trigger,
                recursiveFileLookup=True,
                maxFileAge=_UNBOUNDED_AGE,
            )
            .parquet(f"{self.landing_dir}/{feed}")
            for feed in self.feeds
        }
        return self.writer(streams).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )


class MergingJob(StreamJob):
    """Merges each micro-batch into stored tables, processing all feeds in a single streaming query."""

    @abstractmethod
    def apply(self, batch: dict[str, DataFrame], batch_id: int) -> None:
        """Merge each feed's new rows. Must be idempotent: Spark replays an interrupted batch with the same ID."""

    def writer(self, streams: dict[str, DataFrame]) -> DataStreamWriter:
        multiplexed = union_all(
            stream.select(struct("*").alias(feed)) for feed, stream in streams.items()
        )
        return multiplexed.writeStream.foreachBatch(self._apply_mixed)

    def _apply_mixed(self, batch_df: DataFrame, batch_id: int) -> None:
        # Each action rereads the batch's files. It is not cached because the structs would grow several times in size.
        self.apply(
            {
                feed: batch_df.filter(isnotnull(feed)).select(f"{feed}.*")
                for feed in self.feeds
            },
            batch_id,
        )
