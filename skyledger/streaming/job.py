"""Base classes for streaming jobs: a root directory for tables and the checkpoint, and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import POLL_SECONDS
from skyledger.sources.change_log import ChangeLog
from skyledger.sources.table import Table

POLL_INTERVAL = timedelta(seconds=POLL_SECONDS)


class StreamJob(ABC):
    """A streaming job that writes micro-batches to a ``result`` table, and optionally others, under ``root``.

    After a restart, Spark replays the unfinished micro-batch with the same ``epoch_id``. Every
    :meth:`apply` implementation is idempotent, which gives each job exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, root: str, result: Table, columns: Sequence[str]):
        self.root = root
        self.result = result
        self._columns = columns

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Only filters and projections made here are pushed down to the scan."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    def stored(self) -> DataFrame:
        """Return the current rows of the result table."""
        return self.result.read()

    def read(self) -> DataFrame:
        """Return the job's current result, without the table's metadata columns."""
        return self.stored().select(*self._columns)

    def start(
        self, stream_df: DataFrame, every: timedelta | None = POLL_INTERVAL
    ) -> StreamingQuery:
        """Start or resume the query with a processing-time trigger, or ``availableNow`` if ``every`` is None."""
        self.result.create()
        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(stream_df, every=None).awaitTermination()
        return self.read()


class KeyedAggregateStream(StreamJob):
    """A streaming aggregate with one row per key. Each micro-batch writes only the rows that it updates."""

    output_mode = "update"

    def __init__(self, root: str, change_log: ChangeLog, columns: Sequence[str]):
        super().__init__(root, change_log.table, columns)
        self._changes = change_log

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        self._changes.write(batch_df, epoch_id)

    def stored(self) -> DataFrame:
        return self._changes.read()
