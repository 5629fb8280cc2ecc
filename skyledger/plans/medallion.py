"""End-to-end medallion pipeline: raw payloads to bronze, silver, quality gate, gold and dashboard."""

import logging
import uuid
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StructType

from skyledger.functions.times import timestamp_literal, to_utc
from skyledger.operators import cleaning, gate, payloads
from skyledger.plans import bronze, layers, reports
from skyledger.plans.inbox import Inbox
from skyledger.plans.lake import EVERYTHING, Lake, Span
from skyledger.plans.runs import (
    InvalidInputError,
    FailureHandler,
    RetryPolicy,
    RunLog,
    StageFailedError,
    report_failure,
)
from skyledger.sources import daily_csv
from skyledger.sources.table import Table
from skyledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STAGES = ("expire", "land", "silver", "gate", "gold", "load", "dashboard")


@dataclass(frozen=True)
class Settings:
    """Pipeline configuration for a deployment."""

    rules: cleaning.CleaningRules = cleaning.DEFAULT_RULES
    retention: timedelta = bronze.RETENTION
    retry: RetryPolicy = RetryPolicy()
    catalog_name: str | None = None
    """Base name for the SQL namespaces. Derived from the lake path by default."""
    warehouse: Warehouse | None = None
    """Optional database table into which the windows changed by each load are also upserted."""
    csv_folder: str | None = None
    """Optional directory for ``silver`` and ``gold`` CSV exports of the latest run per feed and day."""
    views_follow_clock: bool = False
    """Whether the 24-hour view is relative to the current time instead of the run's ``as_of``."""
    strict: bool = False
    """Whether to fail the run without loading anything if any snapshot is rejected or fails the quality gate."""
    on_failure: FailureHandler | None = None
    """Callback invoked when a stage fails permanently or a scheduled poll is rejected, e.g. for alerting."""


DEFAULT_SETTINGS = Settings()


class MedallionRun:
    """A single pipeline run. Each stage reads only the persisted output of upstream stages.

    To resume a run, create a new instance with the same ``run_id``. ``snapshots`` (bronze rows or the
    ``Inbox`` of a landing directory) is required only until the ``land`` stage has completed.
    """

    def __init__(
        self,
        lake: Lake,
        run_id: str,
        as_of: datetime,
        snapshots: DataFrame | Inbox | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.lake = lake
        self.log = RunLog(lake.spark, f"{lake.root}/runs/{run_id}", settings.retry)
        self._as_of = to_utc(as_of)
        self._snapshots = snapshots
        self._settings = settings

    @property
    def span(self) -> Span:
        """The range of snapshots ingested by this run."""
        land_result = self.log.entry("land")["result"]
        return Span(
            land_result["first_id"], land_result["last_id"], tuple(land_result["dates"])
        )

    def run(self, until: str = STAGES[-1]) -> None:
        """Run incomplete stages up to and including ``until``, stopping at the first failure."""
        for stage in STAGES[: STAGES.index(until) + 1]:
            if not self.log.is_done(stage):
                self.run_stage(stage)

    def run_stage(self, stage: str) -> None:
        """Run a single stage from its persisted input, even if it has already run."""
        incomplete_stages = [
            upstream
            for upstream in STAGES[: STAGES.index(stage)]
            if not self.log.is_done(upstream)
        ]
        if incomplete_stages:
            raise ValueError(
                f"stage {stage} needs the output of {', '.join(incomplete_stages)}"
            )
        if stage == "land" and self._snapshots is None:
            raise ValueError(
                "this run has not landed its snapshots yet, so it needs them"
            )
        stage_fns = (
            self._expire,
            self._land,
            self._silver,
            self._gate,
            self._gold,
            self._load,
            self._dashboard,
        )
        try:
            self.log.run(stage, dict(zip(STAGES, stage_fns, strict=True))[stage])
        except StageFailedError as error:
            report_failure(error, self._settings.on_failure)
            raise
        if stage == "land" and isinstance(self._snapshots, Inbox):
            self._snapshots.acknowledge(self.span)

    def _expire(self) -> dict:
        return {
            "removed": bronze.apply_retention(
                self.lake.bronze, self._as_of, self._settings.retention
            )
        }

    def _land(self) -> dict:
        incoming_df = (
            self._snapshots.new_snapshots()
            if isinstance(self._snapshots, Inbox)
            else self._snapshots
        )
        return asdict(bronze.land(self.lake.bronze, incoming_df))

    def _silver(self) -> None:
        layers.build_silver(
            self.lake, self.span.read(self.lake.bronze), self.span, self._settings.rules
        )
        self._export(
            "silver",
            self.lake.silver,
            daily_csv.SILVER_EXPORT,
            self.lake.payload_checks,
            payloads.ACCEPTED,
        )

    def _gate(self) -> dict:
        layers.validate_silver(self.lake, self.span)
        rejected_counts = dict(
            layers.get_rejected_snapshots(self.lake, self.span)
            .groupBy("verdict")
            .count()
            .collect()
        )
        if rejected_counts and self._settings.strict:
            raise InvalidInputError(f"snapshots held back: {rejected_counts}")
        if rejected_counts:
            logger.warning("snapshots held back: %s", rejected_counts)
        return {"held": rejected_counts}

    def _gold(self) -> None:
        layers.build_gold(self.lake, self.span)
        self._export(
            "gold",
            self.lake.gold,
            daily_csv.GOLD_EXPORT,
            self.lake.gate_report,
            gate.PASSED,
        )

    def _export(
        self,
        name: str,
        layer: Table,
        export_schema: StructType,
        verdicts: Table,
        required_verdict: str,
    ) -> None:
        """Export a layer as daily CSV. Snapshots rejected upstream do not overwrite that day's output."""
        if csv_dir := self._settings.csv_folder:
            passed_df = self.span.read(verdicts).filter(
                col("verdict") == required_verdict
            )
            runs_df = self.span.read(self.lake.bronze).join(
                passed_df, "snapshot_id", "left_semi"
            )
            export = daily_csv.DailyCsv(
                self.lake.spark, f"{csv_dir}/{name}", export_schema
            )
            export.write(
                runs_df.withColumnRenamed("landed_at", "written_at"),
                self.span.read(layer),
            )

    def _load(self) -> dict:
        report = self.lake.staging.load_gold(
            self.span.read(self.lake.gold), self._as_of
        )
        if warehouse := self._settings.warehouse:
            warehouse.create_if_absent()
            warehouse.upsert(
                self.lake.staging.stored(report.dates).filter(
                    col("load_time") == timestamp_literal(self._as_of)
                )
            )
            warehouse.serve_views(
                None if self._settings.views_follow_clock else self._as_of
            )
        return {"merged": report.lines_merged}

    def _dashboard(self) -> dict:
        catalog = self.lake.staging.serve(self._as_of, self._settings.catalog_name)
        reports.refresh_dashboard(self.lake.dashboard, catalog, self._as_of)
        if self._settings.views_follow_clock:
            catalog.set_up()
        return {"views": catalog.analytics}


def new_run_id(as_of: datetime) -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{as_of:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:12]}"


def run_medallion(
    snapshots: DataFrame,
    output_path: str,
    as_of: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> Lake:
    """Run all stages on bronze ``snapshots`` and return the lake written to ``output_path``."""
    lake = Lake(snapshots.sparkSession, output_path)
    MedallionRun(lake, new_run_id(as_of), as_of, snapshots, settings).run()
    return lake


def audit_snapshots(lake: Lake, span: Span = EVERYTHING) -> DataFrame:
    """Return each snapshot's ``status`` and its current row counts in silver, gold and staging."""
    verdicts_df = span.read(lake.gate_report).select(
        "snapshot_id",
        col("verdict").alias("gate_verdict"),
        col("row_count").alias("silver_rows"),
    )
    gold_counts_df = (
        span.read(lake.gold).groupBy("snapshot_id").agg(count("*").alias("gold_rows"))
    )
    staging_counts_df = (
        lake.staging.stored()
        .groupBy(col("batch_id").alias("snapshot_id"))
        .agg(
            count("*").alias("staging_rows"),
            F.sum("total_flights").alias("staging_flights"),
        )
    )
    status = (
        when(col("verdict") != payloads.ACCEPTED, "rejected")
        .when(col("gate_verdict") == gate.PASSED, "loaded")
        .otherwise("held")
    )
    count_columns = ["silver_rows", "gold_rows", "staging_rows", "staging_flights"]
    return (
        span.read(lake.payload_checks)
        .join(verdicts_df, "snapshot_id", "left")
        .join(gold_counts_df, "snapshot_id", "left")
        .join(staging_counts_df, "snapshot_id", "left")
        .select("snapshot_id", status.alias("status"), *count_columns)
        .fillna(0, count_columns)
    )
