"""Backfill streaming jobs from the raw tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyfall.functions.dates import timestamp_ntz_literal
from tallyfall.functions.frames import union_all
from tallyfall.session import run_in_parallel
from tallyfall.sources.folders import Folder
from tallyfall.sources.raw import Sources
from tallyfall.streaming.jobs import StreamJob

# Each delivery directory is named after its loaded_at high watermark.
_DELIVERY_NAME_FORMAT = "through-%Y%m%d-%H%M%S-%f"
_INITIAL_WATERMARK = datetime(1900, 1, 1)


def backfill(job: StreamJob, sources: Sources, batches: int = 3) -> DataFrame:
    """Copy pending rows to the job's landing directory in load order, process them and return the job's result.

    Rows are split into ``batches`` equal ``loaded_at`` intervals. For each interval, the job resumes from its
    checkpoint and then stops, as in a scheduled run. An interrupted backfill is safe to rerun.
    A load must be complete before it becomes visible in a raw table, because its timestamp is not rescanned.
    """
    feeds = [
        _Feed(sources.read(name), Folder(job.spark, f"{job.landing_dir}/{name}"))
        for name in job.feeds
    ]
    load_times = union_all(feed.undelivered().select("loaded_at") for feed in feeds)
    start, end = load_times.agg(F.min("loaded_at"), F.max("loaded_at")).head()
    watermarks = (
        {start + (end - start) * (n + 1) / batches for n in range(batches)}
        if end
        else {_INITIAL_WATERMARK}
    )
    for watermark in sorted(watermarks):
        run_in_parallel(
            job.spark, partial(_Feed.deliver_through, mark=watermark), feeds
        )
        job.catch_up()
    return job.read()


class _Feed:
    """A raw source table and the landing directory it is copied to."""

    def __init__(self, source_df: DataFrame, landing: Folder) -> None:
        self.rows = source_df
        self.landing = landing

    def undelivered(self) -> DataFrame:
        watermark = self._last_mark()
        return (
            self.rows.filter(col("loaded_at") > timestamp_ntz_literal(watermark))
            if watermark
            else self.rows
        )

    def deliver_through(self, mark: datetime) -> None:
        if mark > (self._last_mark() or datetime.min):
            with self.landing.publishing(
                mark.strftime(_DELIVERY_NAME_FORMAT)
            ) as staging_path:
                self.undelivered().filter(
                    col("loaded_at") <= timestamp_ntz_literal(mark)
                ).write.parquet(staging_path)

    def _last_mark(self) -> datetime | None:
        name = self.landing.last_name("through-*")
        return datetime.strptime(name, _DELIVERY_NAME_FORMAT) if name else None
