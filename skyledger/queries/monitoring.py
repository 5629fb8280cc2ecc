"""Queries for monitoring feed health and data quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import feeds, gate, payloads, profiling
from skyledger.queries import AS_OF
from skyledger.sources.datasets import read_dataset, read_payloads


def poll_gaps(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Find gaps in each feed's 30-minute polling schedule."""
    return feeds.poll_gaps(read_dataset(spark, data_dir, "bronze_snapshots"), as_of)


def repeated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polls whose payload duplicates an earlier one, indicating a retry or a stale source."""
    return feeds.repeated_payloads(read_dataset(spark, data_dir, "bronze_snapshots"))


def snapshot_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag polls that are empty or far below their feed's recent volume."""
    return feeds.detect_volume_drops(read_payloads(spark, data_dir))


def payload_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count JSON types per report field position and day to detect schema drift."""
    return payloads.payload_type_drift(read_payloads(spark, data_dir))


def gate_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each feed's consecutive quality gate failures into incidents."""
    files_df, states_df = (
        read_dataset(spark, data_dir, name)
        for name in ("silver_files", "silver_states")
    )
    return gate.find_failure_streaks(files_df, states_df)


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw sensor fields per day."""
    return profiling.field_profile(read_dataset(spark, data_dir, "state_vectors"))


def report_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics on position age at poll time."""
    return profiling.report_lateness(read_dataset(spark, data_dir, "state_vectors"))
