"""Streaming jobs that load the staging table."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.times import utc_now
from skyledger.plans.inbox import Inbox
from skyledger.plans.lake import Lake
from skyledger.plans.medallion import DEFAULT_SETTINGS, STAGES, MedallionRun, Settings
from skyledger.plans.staging import StagingTable
from skyledger.schemas import STAGING, WINDOW_METRICS
from skyledger.sources import files
from skyledger.streaming.job import StreamJob

Clock = Callable[[], datetime]


class MedallionStream(StreamJob):
    """Runs each micro-batch of bronze snapshots through the stages up to ``until``, writing to the lake at ``root``.

    A later poll overwrites a window regardless of its age, which a watermarked aggregation could not do.
    The stream is therefore stateless: the staging table tracks which snapshot each window came from.

    If ``landing`` is set, the input stream holds the file names from ``sources.landing.watch_landing``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings = DEFAULT_SETTINGS,
        clock: Clock = utc_now,
        until: str = STAGES[-1],
        landing: str | None = None,
    ):
        self.lake = Lake(spark, root)
        super().__init__(root, self.lake.staging.table, STAGING.names)
        self._settings = settings
        self._until = until
        self._landing = landing
        self._clock = clock

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        stream_id = files.read_json(
            self.lake.spark, f"{self.root}/checkpoint/metadata"
        )["id"]
        snapshots = (
            Inbox(self.lake, self._landing, among=batch_df)
            if self._landing
            else batch_df
        )
        MedallionRun(
            self.lake,
            f"{stream_id}-{epoch_id}",
            self._clock(),
            snapshots,
            self._settings,
        ).run(self._until)

    def stored(self) -> DataFrame:
        return self.lake.staging.stored()


class StagingUpsertStream(StreamJob):
    """Upserts incoming gold lines into the staging table. A redelivered batch never overwrites a newer one."""

    def __init__(self, spark: SparkSession, root: str, clock: Clock = utc_now):
        self.staging = StagingTable(spark, f"{root}/staging")
        super().__init__(
            root, self.staging.table, [*WINDOW_METRICS.names, "batch_id", "load_time"]
        )
        self._clock = clock

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        self.staging.load_lines(batch_df, self._clock())

    def stored(self) -> DataFrame:
        return self.staging.stored()
