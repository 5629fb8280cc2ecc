"""Approximate aggregations using mergeable, bounded-size sketches, for metrics too expensive to compute exactly."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from skyledger.functions.columns import evaluate_once
from skyledger.functions.numbers import floor_to
from skyledger.functions.text import normalize_text
from skyledger.functions.times import HOUR_SECONDS, epoch_to_date, epoch_to_timestamp
from skyledger.operators.cleaning import plausible_velocity, filter_valid_country

# 2**14 registers: at most 16 KiB per sketch, for a standard error of 0.8 percent.
HLL_PRECISION = 14

VELOCITY_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_MERGE_GROUPS = 512


def _aircraft_sketch() -> Column:
    # Hash the addresses first because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("icao24"), HLL_PRECISION)


def estimate_distinct_aircraft(reports: DataFrame) -> DataFrame:
    """Count reports and estimate distinct aircraft per poll date and country."""
    return (
        filter_valid_country(reports.filter(col("icao24").isNotNull()))
        .groupBy(epoch_to_date("snapshot_time").alias("poll_date"), "origin_country")
        .agg(
            count("*").alias("reports"),
            hll_sketch_estimate(_aircraft_sketch()).alias("aircraft_estimate"),
        )
    )


def build_hourly_aircraft_sketches(reports: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch per poll hour. The sketches can be retained after the reports expire."""
    return (
        reports.filter(col("icao24").isNotNull())
        .groupBy(floor_to("snapshot_time", HOUR_SECONDS).alias("hour"))
        .agg(count("*").alias("reports"), _aircraft_sketch().alias("aircraft"))
    )


def estimate_rolling_aircraft(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per hour and over the trailing 24 hours, using only the hourly sketches."""
    is_current_hour = col("age") == 0
    return (
        hourly_sketches.withColumn("age", explode(sequence(lit(0), lit(23))))
        .groupBy(
            epoch_to_timestamp(col("hour") + col("age") * HOUR_SECONDS).alias(
                "poll_hour"
            )
        )
        .agg(
            F.sum("reports").alias("reports_24h"),
            hll_sketch_estimate(
                hll_union_agg(when(is_current_hour, col("aircraft")))
            ).alias("aircraft_hour"),
            hll_sketch_estimate(hll_union_agg("aircraft")).alias("aircraft_24h"),
            bool_or(is_current_hour).alias("was_polled"),
        )
        .filter("was_polled")
        .drop("was_polled")
    )


def estimate_velocity_quantiles(
    reports: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quantiles of plausible airborne speeds per country, with relative rank error up to ``rank_error``."""
    airborne = reports.filter(
        ~col("on_ground").eqNullSafe(True) & plausible_velocity().isNotNull()
    )
    quantiles = percentile_approx(
        "velocity", list(VELOCITY_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        filter_valid_country(airborne)
        .groupBy("origin_country")
        .agg(count("*").alias("reports"), quantiles.alias("quantiles"))
        .select(
            "origin_country",
            "reports",
            *(
                col("quantiles")[index].alias(name)
                for index, name in enumerate(VELOCITY_QUANTILES)
            ),
        )
    )


def find_frequent_callsigns(
    reports: DataFrame, min_support: float = 0.0002
) -> DataFrame:
    """Return every callsign with a report share of at least ``min_support``, and none below half of that.

    A frequent-items sketch never undercounts, and with ``8 / min_support`` counters it overcounts
    by less than ``min_support / 2`` of the reports. Sketches are merged in two stages so that no
    single task receives a sketch from every input partition.
    """
    num_counters = math.ceil(8 / min_support)
    top_k = math.ceil(2 / min_support)
    partial_sketches = (
        reports.select(evaluate_once(normalize_text("callsign")).alias("callsign"))
        .dropna()
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            expr(f"approx_top_k_accumulate(callsign, {num_counters})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so empty input yields no rows; a global aggregate would have no sketch to read.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
        ).alias("top"),
        F.sum("rows").alias("total_reports"),
    )
    return merged.select(
        inline("top").alias("callsign", "reports_estimate"), "total_reports"
    ).filter(col("reports_estimate") / col("total_reports") >= min_support)
