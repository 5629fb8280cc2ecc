"""Queries that turn reports into window metrics: cleaning, the quality gate and gold aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from skyledger import schemas
from skyledger.functions.numbers import nan_to_null
from skyledger.operators import cleaning, gold
from skyledger.operators.grouping import join_lookup, transform_by_key
from skyledger.plans import layers
from skyledger.plans.lake import Lake
from skyledger.sources import daily_csv
from skyledger.sources.datasets import read_dataset, read_payloads
from skyledger.sources.scratch import new_scratch_path
from skyledger.sources.table import save_result


def silver_transform(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build the silver layer from raw payloads, record a verdict per payload, and return the silver rows."""
    lake = Lake(spark, store or new_scratch_path(spark, "silver"))
    layers.build_silver(lake, read_dataset(spark, data_dir, "bronze_snapshots"))
    return lake.silver.read().select(schemas.SILVER.names)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per payload, the reports dropped by each cleaning rule and those that reach silver."""
    return cleaning.build_cleaning_funnel(read_payloads(spark, data_dir))


def latest_per_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest archived report per aircraft and snapshot, without applying the cleaning rules."""
    reports = read_dataset(spark, data_dir, "state_vectors").withColumn(
        "velocity", nan_to_null("velocity")
    )
    fields = (
        "icao24",
        "last_contact",
        "time_position",
        "callsign",
        "origin_country",
        "velocity",
    )
    return transform_by_key(
        reports.select("snapshot_id", "pos", *fields),
        ["snapshot_id"],
        cleaning.latest_per_aircraft,
    )


def clean_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the silver cleaning rules to the archive of decoded reports."""
    return cleaning.clean_archive(read_dataset(spark, data_dir, "state_vectors"))


def rejected_reports(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Quarantine the archived reports dropped by cleaning and return them with their rejection reasons."""
    rejected = cleaning.rejected_reports(read_dataset(spark, data_dir, "state_vectors"))
    quarantined = save_result(rejected, store or new_scratch_path(spark, "rejected"))
    return quarantined.select("snapshot_id", "pos", "icao24", "reason", "newest_pos")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input and output rows of the cleaning, quality gate and gold stages per archived snapshot."""
    return gold.stage_counts(read_dataset(spark, data_dir, "state_vectors"))


def quality_gate(
    spark: SparkSession, data_dir: str, strict: bool = False, store: str | None = None
) -> DataFrame:
    """Validate the silver files, release those that pass, quarantine the rest, and return the report."""
    files, rows = (
        read_dataset(spark, data_dir, name)
        for name in ("silver_files", "silver_states")
    )
    return layers.validate_silver_files(
        files, rows, store or new_scratch_path(spark, "gate"), strict
    ).report


def gold_aggregate(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Aggregate the silver rows, write the gold layer, and return it."""
    return layers.aggregate_files(
        read_dataset(spark, data_dir, "silver_states"),
        store or new_scratch_path(spark, "gold"),
    )


def _export_silver(
    spark: SparkSession, data_dir: str, store: str | None
) -> daily_csv.DailyCsv:
    export = daily_csv.DailyCsv(
        spark, store or new_scratch_path(spark, "silver-csv"), daily_csv.SILVER_EXPORT
    )
    export.write(
        read_dataset(spark, data_dir, "silver_files"),
        read_dataset(spark, data_dir, "silver_states"),
    )
    return export


def silver_daily_files(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export the latest silver snapshot per feed and day as CSV, and read the rows back."""
    return _export_silver(spark, data_dir, store).read()


def silver_export_sizes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export silver as CSV and return the row count per feed and day, including empty exports."""
    export = _export_silver(spark, data_dir, store)
    key_columns = ["feed", "run_date"]
    row_counts = export.read().groupBy(key_columns).agg(count("*").alias("row_count"))
    return (
        export.runs()
        .select(key_columns)
        .join(row_counts, key_columns, "left")
        .fillna(0, ["row_count"])
    )


def gold_daily_files(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export the gold rows of the latest snapshot per feed and day as CSV, and read them back."""
    runs, silver = (
        read_dataset(spark, data_dir, name)
        for name in ("silver_files", "silver_states")
    )
    latest_silver = join_lookup(
        silver,
        daily_csv.get_latest_runs(runs).select("snapshot_id"),
        ["snapshot_id"],
        "left_semi",
    )
    export = daily_csv.DailyCsv(
        spark, store or new_scratch_path(spark, "gold-csv"), daily_csv.GOLD_EXPORT
    )
    export.write(runs, gold.window_metrics(latest_silver))
    return export.read()
