"""Queries for raw payload ingestion, retention and decoding."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length

from skyledger.operators import payloads
from skyledger.plans import bronze
from skyledger.plans.lake import Lake
from skyledger.queries import AS_OF
from skyledger.sources.datasets import (
    read_dataset,
    read_payloads,
    repartition_snapshots,
)
from skyledger.sources.scratch import new_scratch_path

_LISTING_COLUMNS = ("snapshot_id", "feed", "file_name", "landed_at")


def bronze_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest responses into bronze unchanged and return the digest and report count of each stored payload."""
    lake = Lake(spark, store or new_scratch_path(spark, "ingest"))
    return bronze.ingest(
        lake.bronze,
        read_dataset(spark, data_dir, "bronze_snapshots"),
        f"{lake.root}/receipts",
    )


def bronze_append(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append responses to bronze and return the snapshot count and payload bytes per day and feed."""
    table = Lake(spark, store or new_scratch_path(spark, "append")).bronze
    bronze.land(table, read_dataset(spark, data_dir, "bronze_snapshots"))
    total_bytes = F.sum(coalesce(octet_length("payload"), lit(0)))
    return (
        table.read()
        .groupBy("ingest_date", "feed")
        .agg(count("*").alias("snapshots"), total_bytes.alias("payload_bytes"))
    )


def bronze_scan(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest payloads, read them back from bronze, and return each one's poll time and report count."""
    table = Lake(spark, store or new_scratch_path(spark, "scan")).bronze
    span = bronze.land(table, read_dataset(spark, data_dir, "bronze_snapshots"))
    counts_df = payloads.count_states(repartition_snapshots(span.read(table)))
    return counts_df.select(
        "snapshot_id",
        "landed_at",
        payloads.poll_time().alias("snapshot_time"),
        "state_count",
    )


def bronze_expired(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the snapshots past the retention period without deleting them."""
    return (
        read_dataset(spark, data_dir, "bronze_snapshots")
        .filter(bronze.is_expired(as_of))
        .select(*_LISTING_COLUMNS)
    )


def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Apply the two-day retention policy to a stored copy of the snapshots and flag those removed."""
    snapshots_df = read_dataset(spark, data_dir, "bronze_snapshots")
    table = Lake(spark, store or new_scratch_path(spark, "retention")).bronze
    bronze.land(table, snapshots_df)
    bronze.apply_retention(table, as_of)
    retained_df = table.read().select("snapshot_id", lit(False).alias("removed"))
    return (
        snapshots_df.select(*_LISTING_COLUMNS)
        .join(retained_df, "snapshot_id", "left")
        .fillna({"removed": True})
    )


def snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports in each payload and flag empty payloads."""
    return payloads.count_states(read_payloads(spark, data_dir)).select(
        "snapshot_id", "state_count", "is_empty"
    )


def check_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each payload can be decoded and report the reason for any rejection."""
    validated_df = payloads.validate_payloads(read_payloads(spark, data_dir))
    return validated_df.select(
        "snapshot_id", "verdict", "state_count", "widest", "short_rows"
    )


def decode_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse payloads into one row per report, with all 17 fields as named, typed columns."""
    return payloads.decode_states(read_payloads(spark, data_dir))
