"""Gold aggregations: traffic metrics per snapshot, five-minute window and country."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, desc, when

from skyledger import schemas
from skyledger.functions.numbers import floor_to, nan_to_null, round_half_even
from skyledger.functions.times import (
    DAY_SECONDS,
    WINDOW_SECONDS,
    epoch_to_timestamp,
    to_epoch,
)
from skyledger.operators import cleaning, gate
from skyledger.operators.grouping import first_per_key


class EmptyInputError(ValueError):
    """Raised when there are no silver rows to aggregate."""


def require_non_empty(silver: DataFrame) -> DataFrame:
    """Return ``silver`` unchanged, or raise :class:`EmptyInputError` if it is empty, which indicates a fault."""
    if silver.isEmpty():
        raise EmptyInputError("there are no silver rows to aggregate")
    return silver


def _aggregate_window_groups(
    silver: DataFrame,
    snapshot_columns: Sequence[str] = (),
    extra: Iterable[Column] = (),
) -> DataFrame:
    """Aggregate the measures per snapshot, window and country, including groups with null keys."""
    velocity = nan_to_null("velocity")
    altitude = nan_to_null("baro_altitude")
    window_start = floor_to("time_position", WINDOW_SECONDS).alias("window_start")
    return (
        silver.groupBy("snapshot_id", *snapshot_columns, window_start, "origin_country")
        .agg(
            count("icao24").alias("total_flights"),
            round_half_even(avg(velocity), 2).alias("avg_velocity"),
            F.max(velocity).alias("max_velocity"),
            round_half_even(avg(altitude), 1).alias("avg_altitude"),
            count_if("on_ground").alias("on_ground_count"),
            *extra,
        )
        .withColumn("window_start", epoch_to_timestamp("window_start"))
    )


def has_window_key() -> Column:
    """Return whether both ``window_start`` and ``origin_country`` are non-null."""
    return col("window_start").isNotNull() & col("origin_country").isNotNull()


def window_metrics(silver: DataFrame, *snapshot_columns: str) -> DataFrame:
    """Compute the five measures per window and country, separately for each snapshot.

    ``snapshot_columns`` lists additional snapshot-level columns to retain in the output.
    """
    return _aggregate_window_groups(silver, snapshot_columns).filter(has_window_key())


def aggregate_windows_with_quality_metrics(silver: DataFrame) -> DataFrame:
    """Aggregate freshly cleaned rows and compute the gate's quality metrics per window in the same pass.

    Summing the metrics per snapshot gives its verdict without rereading the reports, so rows
    with a null window are retained.
    """
    return _aggregate_window_groups(
        silver,
        extra=(expr.alias(name) for name, expr in gate.post_cleaning_metrics().items()),
    )


def build_gold_from_payloads(
    snapshots: DataFrame,
    rules: cleaning.CleaningRules = cleaning.DEFAULT_RULES,
    day: date | None = None,
) -> DataFrame:
    """Build gold rows from raw snapshots that pass the gate, optionally for a single ``day``. Nothing is stored.

    Each snapshot is validated within its payload row, so only reports for the requested day are shuffled.
    """
    valid_reports = cleaning.clean_payloads(
        snapshots, rules, spoils=gate.spoils_snapshot
    )
    if day:
        day_start = int(to_epoch(datetime.combine(day, time.min)))
        valid_reports = valid_reports.filter(
            col("time_position").between(day_start, day_start + DAY_SECONDS - 1)
        )
    return window_metrics(valid_reports)


def get_latest_per_window(gold: DataFrame) -> DataFrame:
    """Return the latest snapshot's row for each window and country. Counts are never summed across snapshots."""
    return first_per_key(gold, schemas.WINDOW_KEY, [desc("snapshot_id")])


def stage_counts(
    reports: DataFrame, rules: cleaning.CleaningRules = cleaning.DEFAULT_RULES
) -> DataFrame:
    """Count the input and output rows of the cleaning, gate and gold stages per snapshot of decoded reports."""
    quality_metrics = gate.post_cleaning_metrics()
    cleaned_counts = (
        cleaning.clean_archive(reports, rules)
        .groupBy(
            "snapshot_id",
            "origin_country",
            floor_to("time_position", WINDOW_SECONDS).alias("window"),
        )
        .agg(*(expr.alias(name) for name, expr in quality_metrics.items()))
        .groupBy("snapshot_id")
        .agg(
            *(F.sum(name).alias(name) for name in quality_metrics),
            count_distinct("origin_country").alias("countries"),
            F.sum(when(col("window").isNotNull(), col("row_count"))).alias(
                "gold_flights"
            ),
            count("window").alias("gold_rows"),
        )
    )
    raw_counts = reports.groupBy("snapshot_id").agg(count("*").alias("raw_rows"))
    passed = col("verdict") == gate.PASSED
    return gate.with_verdict(
        raw_counts.join(cleaned_counts, "snapshot_id", "left").fillna(0)
    ).select(
        "snapshot_id",
        "raw_rows",
        col("row_count").alias("silver_rows"),
        "countries",
        passed.alias("passed"),
        *(
            when(passed, col(name)).otherwise(0).alias(name)
            for name in ("gold_flights", "gold_rows")
        ),
    )
