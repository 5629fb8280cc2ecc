"""Historical reprocessing: replays of stored bronze data and backfills from the report archive."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.operators import cleaning, gate, gold
from skyledger.plans import layers
from skyledger.plans.lake import EVERYTHING, Lake, Span
from skyledger.plans.staging import StagingTable
from skyledger.schemas import WINDOW_KEY
from skyledger.sources.scratch import SavedCopy
from skyledger.sources.table import save_result

_GOLD_KEY = ["snapshot_id", *WINDOW_KEY]


def rebuild(
    lake: Lake,
    rules: cleaning.CleaningRules = cleaning.DEFAULT_RULES,
    span: Span = EVERYTHING,
) -> None:
    """Rebuild silver, the quality gate report and gold from the stored bronze data in ``span``.

    Snapshots whose bronze data has expired keep their existing rows.
    """
    layers.build_silver(lake, span.read(lake.bronze), span, rules)
    layers.validate_silver(lake, span)
    layers.build_gold(lake, span)


def replay(
    lake: Lake, rules: cleaning.CleaningRules, span: Span = EVERYTHING
) -> DataFrame:
    """Run :func:`rebuild` with new ``rules`` and return the gold rows whose flight count changed.

    The staging table is not modified, so the changes can be reviewed before they are loaded.
    """

    def read_flight_counts(alias: str) -> DataFrame:
        return span.read(lake.gold).select(
            *_GOLD_KEY, col("total_flights").alias(alias)
        )

    counts_before = SavedCopy(read_flight_counts("flights_before"))
    rebuild(lake, rules, span)
    return (
        counts_before.rows.join(read_flight_counts("flights_after"), _GOLD_KEY, "full")
        .fillna(0, ["flights_before", "flights_after"])
        .filter(col("flights_before") != col("flights_after"))
    )


@dataclass(frozen=True)
class BackfillResult:
    """The outputs written by :func:`backfill_staging`."""

    staging: StagingTable
    held: DataFrame
    """The snapshots that failed the quality gate, with their ``verdict``."""


def backfill_staging(
    reports: DataFrame,
    output_dir: str,
    load_time: datetime,
    rules: cleaning.CleaningRules = cleaning.DEFAULT_RULES,
) -> BackfillResult:
    """Clean, validate and aggregate decoded reports into a staging table in the new directory ``output_dir``.

    The result matches loading the snapshots one at a time, but the archive is cleaned only once
    and nothing larger than its window metrics is written.
    """
    staging = StagingTable(reports.sparkSession, f"{output_dir}/staging")
    with SavedCopy(
        gold.aggregate_windows_with_quality_metrics(
            cleaning.clean_archive(reports, rules)
        )
    ) as window_metrics:
        gate_results = gate.build_report_from_metrics(
            reports.select("snapshot_id").distinct(), window_metrics
        )
        gate_report = save_result(gate_results, f"{output_dir}/gate_report")
        staging.load_gold(
            gate.released(window_metrics.filter(gold.has_window_key()), gate_report),
            load_time,
        )
    return BackfillResult(staging, gate.failures(gate_report))
