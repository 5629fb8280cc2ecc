"""The data quality gate between silver and gold. Each snapshot passes or is quarantined as a whole."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from skyledger import schemas
from skyledger.functions.columns import first_matching_label
from skyledger.operators import cleaning, payloads
from skyledger.operators.grouping import join_lookup
from skyledger.operators.sequences import OrderedScan, increment_on_change

PASSED = "passed"

# Columns required to aggregate a silver file.
REQUIRED_COLUMNS = (
    "icao24",
    "origin_country",
    "velocity",
    "on_ground",
    "time_position",
)

REPORT_COLUMNS = (
    "snapshot_id",
    "verdict",
    "row_count",
    "missing_columns",
    "duplicate_keys",
    "null_keys",
    "negative_velocities",
    "null_countries",
    "countries",
)


@dataclass(frozen=True)
class QualityCheck:
    """A single check in the quality gate."""

    evidence: str
    """The metric column in the gate report that the check evaluates."""
    fails_if: str
    """A SQL failure condition on that column."""
    message: str
    """The error message template, with a placeholder for the metric value."""


# Keyed by verdict, in evaluation order.
CHECKS = {
    "no_rows": QualityCheck("row_count", "row_count = 0", "it has {} rows"),
    "missing_columns": QualityCheck(
        "missing_columns", "size(missing_columns) > 0", "it lacks the columns {}"
    ),
    "duplicate_key": QualityCheck(
        "duplicate_keys", "duplicate_keys > 0", "{} rows repeat an icao24"
    ),
    "null_key": QualityCheck("null_keys", "null_keys > 0", "{} rows have no icao24"),
    "negative_velocity": QualityCheck(
        "negative_velocities", "negative_velocities > 0", "{} speeds are negative"
    ),
    "null_country": QualityCheck(
        "null_countries", "null_countries > 0", "{} rows have no origin_country"
    ),
}


class QualityError(Exception):
    """Raised when a snapshot fails the gate in strict mode. ``report`` is its row in the gate report."""

    def __init__(self, report: Row):
        check = CHECKS[report["verdict"]]
        detail = check.message.format(report[check.evidence])
        super().__init__(
            f"snapshot {report['snapshot_id']} failed with {report['verdict']}: {detail}"
        )
        self.report = report


def with_verdict(metrics: DataFrame) -> DataFrame:
    """Add ``verdict``: the first failed check, or ``PASSED``. Checks whose metric column is missing are skipped."""
    failure_conditions = {
        verdict: F.expr(check.fails_if)
        for verdict, check in CHECKS.items()
        if check.evidence in metrics.columns
    }
    return metrics.withColumn(
        "verdict", first_matching_label(failure_conditions, otherwise=PASSED)
    )


def post_cleaning_metrics(row_filter: Column | None = None) -> dict[str, Column]:
    """Return aggregates, over rows matching ``row_filter``, for the only checks that can fail after cleaning."""
    row_filter = lit(True) if row_filter is None else row_filter
    return {
        "row_count": count_if(row_filter),
        "null_keys": count_if(row_filter & col("icao24").isNull()),
        "negative_velocities": count_if(row_filter & (col("velocity") < 0)),
    }


def spoils_snapshot(field: cleaning.FieldAccessor) -> Column:
    """Return whether a cleaned row causes its whole snapshot to fail the gate."""
    return field("icao24").isNull() | (field("velocity") < 0)


def _with_counts(
    snapshots: DataFrame, df: DataFrame, aggregates: dict[str, Column]
) -> DataFrame:
    counts = df.groupBy("snapshot_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return snapshots.join(counts, "snapshot_id", "left").fillna(0, list(aggregates))


def build_post_cleaning_report(snapshots: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute the same verdicts as :func:`gate_report` for silver cleaned by this library.

    Cleaning guarantees all required columns, non-null countries and unique aircraft per snapshot.
    Rechecking uniqueness would be the only shuffle of individual reports in the whole job.
    """
    return with_verdict(_with_counts(snapshots, silver, post_cleaning_metrics()))


def build_report_from_metrics(snapshots: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute the result of :func:`build_post_cleaning_report` by summing partial counts per snapshot."""
    return with_verdict(
        _with_counts(
            snapshots, metrics, {name: F.sum(name) for name in post_cleaning_metrics()}
        )
    )


def gate_report(snapshots: DataFrame, silver: DataFrame) -> DataFrame:
    """Validate each snapshot's rows in ``silver``, adding the verdict and all quality metrics to ``snapshots``.

    ``snapshots`` is needed because a snapshot with no rows must also fail. Required columns are checked
    against ``column_names`` if ``snapshots`` has that column, and otherwise against the columns of ``silver``.
    """
    header = (
        col("column_names")
        if "column_names" in snapshots.columns
        else lit(silver.columns)
    )
    missing_columns = [name for name in REQUIRED_COLUMNS if name not in silver.columns]
    df = silver.select(
        "*",
        *(
            lit(None).cast(schemas.SILVER[name].dataType).alias(name)
            for name in missing_columns
        ),
    )
    aggregates = {
        **post_cleaning_metrics(),
        "duplicate_keys": count("*") - count_distinct(struct("icao24")),
        "null_countries": count_if(col("origin_country").isNull()),
        # Country cardinality is low, and a second count_distinct would make Spark duplicate every row.
        "countries": array_size(collect_set("origin_country")).cast("long"),
    }
    metrics = _with_counts(snapshots, df, aggregates)
    return with_verdict(
        metrics.withColumn(
            "missing_columns", array_except(lit([*REQUIRED_COLUMNS]), header)
        )
    )


def get_check_outcomes(report: DataFrame, check_name: str) -> DataFrame:
    """Return the result of one check for each snapshot, even those that failed an earlier check."""
    check = CHECKS[check_name]
    return report.select(
        "snapshot_id", check.evidence, (~F.expr(check.fails_if)).alias("passed")
    )


def failures(report: DataFrame) -> DataFrame:
    """Filter the gate report to failed snapshots."""
    return report.filter(col("verdict") != PASSED)


def released(df: DataFrame, report: DataFrame) -> DataFrame:
    """Return the rows whose snapshot passed the gate."""
    passed_ids = report.filter(col("verdict") == PASSED).select("snapshot_id")
    return join_lookup(df, passed_ids, ["snapshot_id"], "left_semi")


def get_quarantined_rows(df: DataFrame, report: DataFrame) -> DataFrame:
    """Return all rows from failed snapshots, each with its snapshot's ``verdict``."""
    return join_lookup(
        df, failures(report).select("snapshot_id", "verdict"), ["snapshot_id"]
    )


def raise_on_failure(report: DataFrame) -> None:
    """Raise :class:`QualityError` for the earliest failed snapshot, if any."""
    first_failure = failures(report).orderBy("snapshot_id").first()
    if first_failure is not None:
        raise QualityError(first_failure)


def alerts(
    snapshots: DataFrame, rules: cleaning.CleaningRules = cleaning.DEFAULT_RULES
) -> DataFrame:
    """Return one alert per raw snapshot that cannot be decoded or would fail the gate."""
    aggregates = post_cleaning_metrics(col("drop_reason").isNull())
    report = with_verdict(
        cleaning.apply_rules_to_payloads(snapshots, rules)
        .groupBy("snapshot_id", "feed", "landed_at")
        .agg(
            bool_or(col("verdict") != payloads.ACCEPTED).alias("rejected"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )
    is_rejected = col("rejected")
    return failures(report).select(
        "snapshot_id",
        "feed",
        "landed_at",
        when(is_rejected, "silver").otherwise("gate").alias("stage"),
        when(is_rejected, "bad_payload").otherwise(col("verdict")).alias("reason"),
        col("row_count").alias("rows_held"),
    )


def find_failure_streaks(files: DataFrame, silver: DataFrame) -> DataFrame:
    """Group each feed's consecutive gate failures into incidents, with the time of recovery."""
    outcomes = gate_report(files, silver).withColumn("failed", col("verdict") != PASSED)
    value_columns = ["written_at", "verdict", "row_count", "failed"]
    return (
        OrderedScan(
            ["feed"],
            "snapshot_id",
            value_columns,
            totals={"streak_no": increment_on_change("failed")},
        )
        .over(outcomes, like=files)
        .filter("failed")
        .groupBy("feed", "streak_no")
        .agg(
            F.min("snapshot_id").alias("first_snapshot_id"),
            min_by("written_at", "snapshot_id").alias("started_at"),
            min_by("verdict", "snapshot_id").alias("first_verdict"),
            count("*").alias("failures"),
            F.sum("row_count").alias("rows_held"),
            F.max(when(~col("next.failed"), col("next.written_at"))).alias(
                "recovered_at"
            ),
        )
        .select(
            "first_snapshot_id",
            "feed",
            "started_at",
            "first_verdict",
            "failures",
            "rows_held",
            "recovered_at",
        )
    )
