"""Aircraft tracks: positions from multiple polls, ordered by time.

A *fix* is an aircraft's position at a given second, taken from the first poll that reported it.
Many aircraft can share one address, so a track may be too large for a single task; see
:mod:`skyledger.operators.sequences`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    try_add,
    try_subtract,
    when,
)

from skyledger.functions import geo
from skyledger.functions.numbers import nan_to_null
from skyledger.functions.times import DAY_SECONDS, WINDOW_SECONDS, exceeds_by
from skyledger.operators.aircraft import POSITION_KEY
from skyledger.operators.cleaning import MAX_VELOCITY
from skyledger.operators.sequences import Condition, OrderedScan, Increment, each_row

# Two and a half poll intervals: one missed poll does not break a track, but two do.
MAX_GAP_SECONDS = 4500


def filter_located_reports(reports: DataFrame) -> DataFrame:
    """Keep reports that have an aircraft address, a position timestamp and coordinates."""
    return reports.filter(
        col("icao24").isNotNull()
        & col("time_position").isNotNull()
        & geo.has_position()
    )


def scan_tracks(
    reports: DataFrame,
    *extra_columns: str,
    totals: Mapping[str, Increment] | None = None,
    latest: Mapping[str, Condition] | None = None,
) -> DataFrame:
    """Run an :class:`OrderedScan` over each aircraft's fixes, keeping their coordinates and ``extra_columns``."""
    scan = OrderedScan(
        ["icao24"],
        "time_position",
        ["latitude", "longitude", *extra_columns],
        ties=["snapshot_id", "pos"],
        totals=totals or {},
        latest=latest or {},
    )
    return scan.over(filter_located_reports(reports), like=reports)


def is_on_ground(fix: Column) -> Column:
    """Return whether a fix was reported on the ground."""
    return fix["on_ground"]


def is_in_the_air(fix: Column) -> Column:
    """Return whether a fix is airborne. A fix with a null ``on_ground`` is neither airborne nor on the ground."""
    return ~fix["on_ground"]


def current_fix() -> Column:
    """Return the current row's time and position as a struct, like ``previous`` and ``next``."""
    return struct("time_position", "latitude", "longitude")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds between two fixes."""
    return try_subtract(end["time_position"], start["time_position"])


def follows_within(start: Column, end: Column, seconds: int) -> Column:
    """Return whether both fixes exist and are at most ``seconds`` apart. The result is never null."""
    exceeds_gap = exceeds_by(end["time_position"], start["time_position"], seconds)
    return start.isNotNull() & end.isNotNull() & ~exceeds_gap


def aircraft_tracks(reports: DataFrame) -> DataFrame:
    """Return each fix with its sequence number, time and distance from the previous fix, and cumulative distance."""
    previous = col("previous")
    return scan_tracks(
        reports, totals={"fix_no": each_row, "total_km": geo.distance_km}
    ).select(
        *POSITION_KEY,
        "fix_no",
        "latitude",
        "longitude",
        seconds_between(previous, current_fix()).alias("gap_seconds"),
        geo.distance_km(previous, current_fix()).alias("step_km"),
        "total_km",
    )


def assign_flight_legs(
    reports: DataFrame, *extra_columns: str, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Sessionize airborne fixes into legs, adding ``leg_no``, ``continues_leg`` and ``step_km`` (0 at leg start)."""

    def continues_leg(previous: Column, fix: Column) -> Column:
        return follows_within(previous, fix, max_gap) & ~previous["on_ground"]

    def starts_leg(previous: Column, fix: Column) -> Column:
        return (~fix["on_ground"] & ~continues_leg(previous, fix)).cast("int")

    filled_reports = reports.withColumn("on_ground", coalesce("on_ground", lit(False)))
    previous = col("previous")
    return (
        scan_tracks(
            filled_reports, "on_ground", *extra_columns, totals={"leg_no": starts_leg}
        )
        .filter(~col("on_ground"))
        .withColumn("continues_leg", continues_leg(previous, current_fix()))
        .withColumn(
            "step_km",
            when(
                col("continues_leg"), geo.distance_km(previous, current_fix())
            ).otherwise(0.0),
        )
    )


def flight_legs(reports: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Return one row per flight leg: consecutive airborne fixes, ended by a landing or a gap in the track."""
    is_landing = follows_within(current_fix(), col("next"), max_gap) & col(
        "next.on_ground"
    )
    return (
        assign_flight_legs(reports, "baro_altitude", max_gap=max_gap)
        .groupBy("icao24", "leg_no")
        .agg(
            F.min("time_position").alias("start_time"),
            F.max("time_position").alias("end_time"),
            count("*").alias("fixes"),
            F.sum("step_km").alias("distance_km"),
            F.max(nan_to_null("baro_altitude")).alias("max_altitude"),
            bool_or(is_landing).alias("landed"),
        )
        .drop("leg_no")
    )


def position_jumps(reports: DataFrame, max_velocity: float = MAX_VELOCITY) -> DataFrame:
    """Return outlier fixes whose implied inbound and outbound speeds both exceed ``max_velocity``."""

    def implied_speed(start: Column, end: Column) -> Column:
        return geo.distance_km(start, end) * 1000 / seconds_between(start, end)

    return (
        scan_tracks(reports, "snapshot_id")
        .select(
            *POSITION_KEY,
            "snapshot_id",
            "latitude",
            "longitude",
            implied_speed(col("previous"), current_fix()).alias("speed_in"),
            implied_speed(current_fix(), col("next")).alias("speed_out"),
        )
        .filter((col("speed_in") > max_velocity) & (col("speed_out") > max_velocity))
    )


def resample(
    reports: DataFrame, step: int = WINDOW_SECONDS, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Resample each track at multiples of ``step`` seconds, interpolating across gaps of up to ``max_gap``."""
    fix_time = col("time_position")
    next_fix = col("next")
    grid_time = col("grid_time")
    grid_start = try_add(fix_time, pmod(-pmod(fix_time, lit(step)), lit(step)))
    grid_end = when(
        follows_within(current_fix(), next_fix, max_gap), next_fix["time_position"] - 1
    ).otherwise(fix_time)
    fraction = (grid_time - fix_time) / seconds_between(current_fix(), next_fix)
    position = when(grid_time == fix_time, geo.point()).otherwise(
        geo.interpolate(current_fix(), next_fix, fraction)
    )
    return (
        scan_tracks(reports)
        .withColumn(
            "grid_time",
            explode(
                when(grid_start <= grid_end, sequence(grid_start, grid_end, lit(step)))
            ),
        )
        .withColumn("position", position)
        .select(
            "icao24",
            grid_time,
            "position.*",
            (grid_time != fix_time).alias("interpolated"),
        )
    )


def route_counts(reports: DataFrame, max_seconds: int = DAY_SECONDS) -> DataFrame:
    """Count trips per pair of one-degree grid cells. A trip is two successive ground fixes with a flight between."""
    departure = col("departure")
    origin = geo.grid_cell(departure)
    destination = geo.grid_cell(geo.point())
    is_arrival = col("on_ground") & (
        col("last_airborne.time_position") > departure["time_position"]
    )
    return (
        scan_tracks(
            reports,
            "on_ground",
            latest={"departure": is_on_ground, "last_airborne": is_in_the_air},
        )
        .filter(
            is_arrival
            & follows_within(departure, current_fix(), max_seconds)
            & (origin != destination)
        )
        .groupBy(
            origin["lat_cell"].alias("from_lat"),
            origin["lon_cell"].alias("from_lon"),
            destination["lat_cell"].alias("to_lat"),
            destination["lon_cell"].alias("to_lon"),
        )
        .agg(
            count("*").alias("trips"),
            count_distinct("icao24").alias("aircraft"),
            F.min(seconds_between(departure, current_fix())).alias("min_seconds"),
        )
    )
