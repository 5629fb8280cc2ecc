"""Streaming jobs that monitor incoming bronze snapshots."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import cleaning, feeds, gate
from skyledger.plans.bronze import with_ingest_date
from skyledger.schemas import DATE, LONG, SNAPSHOT_ID, TEXT, TIMESTAMP, schema
from skyledger.sources.change_log import ChangeLog
from skyledger.sources.table import Table
from skyledger.streaming.job import KeyedAggregateStream, StreamJob

ALERTS = schema(
    SNAPSHOT_ID, feed=TEXT, landed_at=TIMESTAMP, stage=TEXT, reason=TEXT, rows_held=LONG
)

FEED_STATUS = schema(
    feed=TEXT,
    polls=LONG,
    empty_polls=LONG,
    last_landed_at=TIMESTAMP,
    last_usable_at=TIMESTAMP,
)


class GateAlertStream(StreamJob):
    """Appends one alert for every snapshot that cannot be decoded or fails the quality gate."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: cleaning.CleaningRules = cleaning.DEFAULT_RULES,
    ):
        self._rules = rules
        alerts_table = Table(
            spark, f"{root}/alerts", schema(ALERTS, ingest_date=DATE), ["ingest_date"]
        )
        super().__init__(root, alerts_table, ALERTS.names)

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        self.result.append_new(
            with_ingest_date(gate.alerts(batch_df, self._rules)), ["snapshot_id"]
        )


class FeedStatusStream(KeyedAggregateStream):
    """Tracks each feed's poll counts and latest delivery. The streaming state is one row per feed."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            root,
            ChangeLog(spark, f"{root}/status", FEED_STATUS, ["feed"]),
            FEED_STATUS.names,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return feeds.aggregate_feed_activity(stream_df)
