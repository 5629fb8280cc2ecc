"""Scheduled poll processing. Each poll succeeds or fails independently, and every failure is reported.

Polls are processed as a single batch, with the same result as running them sequentially in ID order.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from skyledger.functions.times import utc_now
from skyledger.plans.lake import Lake
from skyledger.plans.layers import get_rejected_snapshots
from skyledger.plans.medallion import (
    DEFAULT_SETTINGS,
    MedallionRun,
    Settings,
    new_run_id,
)
from skyledger.plans.runs import PollsFailedError, report_failure
from skyledger.sources.daily_csv import GOLD_EXPORT, SILVER_EXPORT, DailyCsv

_FEED_DAY_KEY = ["feed", "run_date"]


def run_polls(
    lake: Lake,
    snapshots_df: DataFrame,
    as_of: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[PollsFailedError]:
    """Run the pipeline on the polls in ``snapshots_df`` and export silver and gold CSV per feed and day.

    A poll that fails at silver overwrites nothing; one that fails the quality gate overwrites only its silver CSV.
    Neither blocks other polls. Failures are grouped by stage and reason, passed to ``settings.on_failure`` and
    returned. If ``as_of`` is omitted, the 24-hour view is relative to the current time.
    """
    run_time = as_of or utc_now()
    use_current_time = settings.views_follow_clock or as_of is None
    settings = replace(
        settings,
        csv_folder=_csv_folder(lake, settings),
        views_follow_clock=use_current_time,
    )
    run = MedallionRun(lake, new_run_id(run_time), run_time, snapshots_df, settings)
    run.run()
    grouped_rejections = get_rejected_snapshots(lake, run.span).groupBy(
        "stage", "verdict"
    )
    rejection_counts = grouped_rejections.agg(
        count("*"), F.min("snapshot_id").alias("first_id")
    ).collect()
    failures = [
        PollsFailedError(*row)
        for row in sorted(rejection_counts, key=lambda row: row.first_id)
    ]
    for failure in failures:
        report_failure(failure, settings.on_failure)
    return failures


def run_poll(
    lake: Lake,
    snapshot_df: DataFrame,
    as_of: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Process one poll with :func:`run_polls`. If rejected, raise :class:`PollsFailedError` with the stage and reason."""
    if failures := run_polls(lake, snapshot_df, as_of, settings):
        raise failures[0]


def summarize_daily_runs(
    lake: Lake, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return run counts, failure counts and CSV export totals for each feed and day in bronze.

    An export's columns are null if it was never written.
    """
    csv_dir = _csv_folder(lake, settings)
    polls_df = lake.bronze.read().select(
        "snapshot_id", "feed", col("ingest_date").alias("run_date")
    )
    failure_counts = (
        count_if(col("stage") == stage).alias(f"failed_{stage}")
        for stage in ("silver", "gate")
    )
    outcomes_df = polls_df.join(get_rejected_snapshots(lake), "snapshot_id", "left")
    runs_df = outcomes_df.groupBy(_FEED_DAY_KEY).agg(
        count("*").alias("runs"), *failure_counts
    )
    export_specs = (
        ("silver", SILVER_EXPORT, {"silver_rows": count("*")}),
        (
            "gold",
            GOLD_EXPORT,
            {"gold_rows": count("*"), "gold_flights": F.sum("total_flights")},
        ),
    )
    for layer, export_schema, aggs in export_specs:
        export = DailyCsv(lake.spark, f"{csv_dir}/{layer}", export_schema)
        totals_df = (
            export.read()
            .groupBy(_FEED_DAY_KEY)
            .agg(*(expr.alias(name) for name, expr in aggs.items()))
        )
        exports_df = export.runs().withColumnRenamed(
            "snapshot_id", f"{layer}_snapshot_id"
        )
        runs_df = runs_df.join(
            exports_df.join(totals_df, _FEED_DAY_KEY, "left").fillna(0, list(aggs)),
            _FEED_DAY_KEY,
            "left",
        )
    return runs_df


def _csv_folder(lake: Lake, settings: Settings) -> str:
    return settings.csv_folder or f"{lake.root}/csv"
