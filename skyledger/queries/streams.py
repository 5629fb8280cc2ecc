"""Queries that run each streaming job once over all available data in a dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour

from skyledger.operators import feeds
from skyledger.queries import AS_OF
from skyledger.sources.datasets import read_dataset, stream_dataset, stream_payloads
from skyledger.sources.scratch import new_scratch_path
from skyledger.streaming.aircraft import (
    ContactSessionStream,
    LastPositionStream,
    PositionDeduplicationStream,
    GroundEventStream,
)
from skyledger.streaming.loading import MedallionStream, StagingUpsertStream
from skyledger.streaming.monitoring import FeedStatusStream, GateAlertStream
from skyledger.streaming.traffic import RollingActivity, WindowTraffic


def medallion_stream(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Stream each landed snapshot through the medallion layers into an initially empty staging table."""
    job = MedallionStream(
        spark,
        store or new_scratch_path(spark, "lake"),
        clock=lambda: as_of,
        until="load",
    )
    return job.catch_up(stream_payloads(spark, data_dir, by=hour("landed_at")))


def stream_gate_alerts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Emit one alert for each incoming snapshot that fails decoding or the quality gate."""
    job = GateAlertStream(spark, store or new_scratch_path(spark, "alerts"))
    return job.catch_up(stream_payloads(spark, data_dir))


def stream_feed_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Monitor feed freshness as payloads land, and flag feeds that have stopped delivering reports."""
    job = FeedStatusStream(spark, store or new_scratch_path(spark, "feeds"))
    return feeds.with_staleness(job.catch_up(stream_payloads(spark, data_dir)), as_of)


def stream_staging_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Upsert incoming gold lines into a copy of the staging table."""
    job = StagingUpsertStream(
        spark, store or new_scratch_path(spark, "load"), clock=lambda: as_of
    )
    job.staging.adopt(read_dataset(spark, data_dir, "staging_metrics"))
    return job.catch_up(stream_dataset(spark, data_dir, "gold_batches"))


def stream_report_dedup(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Deduplicate aircraft positions across overlapping polls."""
    job = PositionDeduplicationStream(
        spark, store or new_scratch_path(spark, "positions")
    )
    return job.catch_up(stream_dataset(spark, data_dir, "state_vectors"))


def stream_window_metrics(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Aggregate traffic per country in five-minute windows, updating them when late reports arrive."""
    job = WindowTraffic(spark, store or new_scratch_path(spark, "windows"))
    return job.catch_up(stream_dataset(spark, data_dir, "state_vectors"))


def stream_rolling_activity(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Aggregate activity per country over a 24-hour window that slides every 30 minutes."""
    job = RollingActivity(spark, store or new_scratch_path(spark, "activity"))
    return job.catch_up(stream_dataset(spark, data_dir, "state_vectors"))


def stream_last_position(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Track the last known position of each aircraft."""
    job = LastPositionStream(spark, store or new_scratch_path(spark, "last-positions"))
    return job.catch_up(stream_dataset(spark, data_dir, "state_vectors"))


def stream_contact_sessions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Sessionize each aircraft's reports into periods of continuous contact."""
    job = ContactSessionStream(spark, store or new_scratch_path(spark, "sessions"))
    return job.catch_up(stream_dataset(spark, data_dir, "state_vectors"))


def stream_takeoffs_landings(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Emit an event whenever an aircraft's ground state changes between its consecutive polls."""
    job = GroundEventStream(spark, store or new_scratch_path(spark, "events"))
    return job.catch_up(stream_dataset(spark, data_dir, "state_vectors"))
