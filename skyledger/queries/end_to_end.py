"""End-to-end pipeline queries, from raw payloads or the report archive to the staging table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.times import to_utc
from skyledger.operators import cleaning, gold, views
from skyledger.plans import backfill, bronze, schedule
from skyledger.plans.lake import Lake
from skyledger.plans.medallion import (
    MedallionRun,
    Settings,
    audit_snapshots,
    new_run_id,
    run_medallion,
)
from skyledger.plans.runs import FailureHandler
from skyledger.queries import AS_OF
from skyledger.sources.datasets import read_dataset, read_payloads
from skyledger.sources.scratch import new_scratch_path

STRICTER_RULES = cleaning.CleaningRules(max_position_age=600, max_altitude=15000.0)


def medallion_batch(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Run the full pipeline on the raw payloads, upsert into a copy of the staging table, and return that copy."""
    lake = Lake(spark, store or new_scratch_path(spark, "lake"))
    lake.staging.adopt(read_dataset(spark, data_dir, "staging_metrics"))
    return run_medallion(
        read_dataset(spark, data_dir, "bronze_snapshots"), lake.root, as_of
    ).staging.read()


def medallion_resume(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Stop a run after silver, resume it using only the persisted layers, and return a per-snapshot audit."""
    lake = Lake(spark, store or new_scratch_path(spark, "lake"))
    run_id = new_run_id(as_of)
    MedallionRun(
        lake, run_id, as_of, read_dataset(spark, data_dir, "bronze_snapshots")
    ).run(until="silver")
    MedallionRun(lake, run_id, as_of).run(until="load")
    return audit_snapshots(lake)


def daily_poll_runs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    store: str | None = None,
    on_failure: FailureHandler | None = None,
) -> DataFrame:
    """Process all polls as scheduled runs and summarize failures and CSV exports per feed and day."""
    lake = Lake(spark, store or new_scratch_path(spark, "lake"))
    schedule.run_polls(
        lake,
        read_dataset(spark, data_dir, "bronze_snapshots"),
        as_of,
        Settings(on_failure=on_failure),
    )
    return schedule.summarize_daily_runs(lake)


def bronze_replay(
    spark: SparkSession,
    data_dir: str,
    rules: cleaning.CleaningRules = STRICTER_RULES,
    store: str | None = None,
) -> DataFrame:
    """Build gold, rebuild it from bronze with different cleaning rules, and report which windows changed."""
    lake = Lake(spark, store or new_scratch_path(spark, "lake"))
    bronze.land(lake.bronze, read_dataset(spark, data_dir, "bronze_snapshots"))
    backfill.rebuild(lake)
    return backfill.replay(lake, rules)


def payloads_to_top_countries(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the five busiest countries on the ``as_of`` date from raw payloads, without writing any output."""
    latest_df = gold.get_latest_per_window(
        gold.build_gold_from_payloads(
            read_payloads(spark, data_dir), day=to_utc(as_of).date()
        )
    )
    return views.get_busiest_countries(views.get_today_summary(latest_df, as_of))


def archive_daily_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Backfill a staging table from the full report archive and return its ranked daily summary."""
    reports_df = read_dataset(spark, data_dir, "state_vectors")
    result = backfill.backfill_staging(
        reports_df, store or new_scratch_path(spark, "backfill"), as_of
    )
    return views.country_daily_summary(result.staging.read())
