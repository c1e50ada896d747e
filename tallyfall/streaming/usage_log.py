"""An append-only log of raw usage records, and the usage fact table derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from tallyfall.operators.facts import build_usage_fact
from tallyfall.operators.staging import USAGE_COLUMNS, usage_precedence
from tallyfall.sources.schemas import STORED_COLUMNS, to_ddl
from tallyfall.streaming.jobs import StreamJob


class UsageLogJob(StreamJob):
    """Appends incoming usage files to a log exactly once, using Spark's transactional file sink.

    Records are deduplicated on read, because the valid version may be neither the first nor the last to arrive.
    """

    feeds = ("feature_usage",)

    def __init__(
        self, spark: SparkSession, landing_dir: str, root: str, subscriptions: DataFrame
    ) -> None:
        super().__init__(spark, landing_dir, root)
        self.subscriptions = subscriptions

    def writer(self, streams: dict[str, DataFrame]) -> DataStreamWriter:
        return (
            streams["feature_usage"]
            .writeStream.format("parquet")
            .option("path", f"{self.root}/log")
        )

    def log(self) -> DataFrame:
        """Return all ingested rows, including duplicates."""
        return self.spark.read.schema(to_ddl(STORED_COLUMNS["feature_usage"])).parquet(
            f"{self.root}/log"
        )

    def read(self) -> DataFrame:
        """Return the usage fact table, with each record's row count before deduplication in ``log_rows``."""
        log = self.log()
        valid_version = min_by(struct(*USAGE_COLUMNS[1:]), usage_precedence())
        deduplicated = log.groupBy("usage_id").agg(
            valid_version.alias("valid"), count("*").alias("log_rows")
        )
        return build_usage_fact(
            deduplicated.select("usage_id", "valid.*", "log_rows"),
            self.subscriptions,
            log,
        )
