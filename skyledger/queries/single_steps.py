"""Queries that run each pipeline rule, check and conversion in isolation to show its effect on the data."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, to_date

from skyledger import schemas
from skyledger.functions import json_values, numbers, text, times
from skyledger.operators import cleaning, deliveries, gate, gold, payloads, views
from skyledger.queries import AS_OF
from skyledger.sources.datasets import read_dataset, read_payloads


def _apply_cleaning_rule(
    spark: SparkSession, data_dir: str, reason: str, *output_columns: str
) -> DataFrame:
    valid_reports = cleaning.apply_rule(
        read_dataset(spark, data_dir, "state_vectors"), reason
    )
    return cleaning.normalize_reports(valid_reports).select(
        "snapshot_id", "pos", *output_columns
    )


def drop_no_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop archived reports that have neither a velocity nor an altitude."""
    return _apply_cleaning_rule(
        spark, data_dir, "no_signal", "velocity", "baro_altitude"
    )


def drop_no_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop archived reports that have no origin country."""
    return _apply_cleaning_rule(spark, data_dir, "no_country", "origin_country")


def drop_implausible_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop archived reports with an implausibly high velocity, keeping those where it is unknown."""
    return _apply_cleaning_rule(spark, data_dir, "too_fast", "velocity")


def drop_stale_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop archived reports with a stale position, keeping those where its age is unknown."""
    return _apply_cleaning_rule(
        spark, data_dir, "stale", "time_position", "last_contact"
    )


def silver_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the archived reports and select the silver columns, without filtering any rows."""
    reports = cleaning.normalize_reports(read_dataset(spark, data_dir, "state_vectors"))
    return reports.select("snapshot_id", "pos", *schemas.SILVER_COLUMNS)


def _run_quality_check(spark: SparkSession, data_dir: str, verdict: str) -> DataFrame:
    files, rows = (
        read_dataset(spark, data_dir, name)
        for name in ("silver_files", "silver_states")
    )
    return gate.get_check_outcomes(gate.gate_report(files, rows), verdict)


def check_min_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each silver file has at least one row."""
    return _run_quality_check(spark, data_dir, "no_rows")


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required columns missing from each silver file."""
    return _run_quality_check(spark, data_dir, "missing_columns")


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each silver file for duplicate aircraft keys."""
    return _run_quality_check(spark, data_dir, "duplicate_key")


def check_key_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each silver file for null aircraft keys."""
    return _run_quality_check(spark, data_dir, "null_key")


def check_velocity_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each silver file for negative velocities."""
    return _run_quality_check(spark, data_dir, "negative_velocity")


def check_country_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each silver file for null origin countries."""
    return _run_quality_check(spark, data_dir, "null_country")


def check_gold_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gold stage's input rows per snapshot, failing if the silver layer is empty."""
    silver = gold.require_non_empty(read_dataset(spark, data_dir, "silver_states"))
    return silver.groupBy("snapshot_id").agg(count("*").alias("row_count"))


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the silver rows per snapshot, window and country, without writing the result."""
    return gold.window_metrics(read_dataset(spark, data_dir, "silver_states"))


def _convert_report_fields(
    spark: SparkSession,
    data_dir: str,
    convert: Callable[[Column], Column],
    *fields: str
) -> DataFrame:
    reports = payloads.explode_states(read_payloads(spark, data_dir))
    converted_columns = (
        convert(payloads.entry(col("state"), name)).alias(name) for name in fields
    )
    return reports.select("snapshot_id", "pos", *converted_columns)


def cast_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw report's aircraft address to a string, preserving whitespace and leading zeros."""
    return _convert_report_fields(spark, data_dir, json_values.to_text, "icao24")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric fields that cleaning needs from each raw report. Invalid values become null."""
    fields = (
        "time_position",
        "last_contact",
        "longitude",
        "latitude",
        "baro_altitude",
        "velocity",
    )
    return _convert_report_fields(spark, data_dir, json_values.to_number, *fields)


def coerce_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each raw report's ``on_ground`` flag to a boolean. Missing values become false."""
    return _convert_report_fields(spark, data_dir, json_values.is_truthy, "on_ground")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct country spelling in the archive with its report count and normalized name."""
    spellings = read_dataset(spark, data_dir, "state_vectors").groupBy(
        col("origin_country").alias("spelling")
    )
    return spellings.agg(count("*").alias("reports")).withColumn(
        "origin_country", text.normalize_text("spelling")
    )


def floor_to_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows per five-minute window. Rows without a position time get a null window."""
    window_start = times.floor_to_window("time_position").alias("window_start")
    return (
        read_dataset(spark, data_dir, "silver_states")
        .groupBy(window_start)
        .agg(count("*").alias("row_count"))
    )


def date_functions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Derive each snapshot's ingest date, compact timestamp, and ``is_today`` and ``in_last_24h`` flags."""
    return read_dataset(spark, data_dir, "bronze_snapshots").select(
        "snapshot_id",
        to_date("landed_at").alias("ingest_date"),
        times.format_compact_timestamp("landed_at").alias("stamp"),
        (to_date("landed_at") == to_date(times.timestamp_literal(as_of))).alias(
            "is_today"
        ),
        (
            col("landed_at") >= times.timestamp_literal(as_of - views.ROLLING_PERIOD)
        ).alias("in_last_24h"),
    )


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean velocity per silver snapshot, rounded half to even as in the gold layer."""
    avg_velocity = numbers.round_half_even(avg(numbers.nan_to_null("velocity")), 2)
    return (
        read_dataset(spark, data_dir, "silver_states")
        .groupBy("snapshot_id")
        .agg(avg_velocity.alias("avg_velocity"))
    )


def round_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time mean velocity per country, using the same rounding as the SQL views."""
    by_country = read_dataset(spark, data_dir, "staging_metrics").groupBy(
        "origin_country"
    )
    return by_country.agg(numbers.rounded_mean("avg_velocity", 2).alias("avg_velocity"))


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the float measures of each delivered gold line, with NaN replaced by null for database loading."""
    lines = deliveries.replace_nan_with_null(
        read_dataset(spark, data_dir, "gold_batches")
    )
    return lines.select(*schemas.LINE_ORDER, *schemas.FLOAT_MEASURES)


def layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored silver layer with its declared schema and add each row's source feed."""
    files = read_dataset(spark, data_dir, "silver_files").select("snapshot_id", "feed")
    return read_dataset(spark, data_dir, "silver_states").join(
        files, "snapshot_id", "left"
    )
