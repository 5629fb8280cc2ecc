"""Flight operations metrics: emergency episodes, daily airline activity and turnarounds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    min_by,
    regexp_extract,
    when,
)

from skyledger.functions import geo
from skyledger.functions.columns import first_matching_label
from skyledger.functions.text import normalize_text
from skyledger.functions.times import DAY_SECONDS, epoch_to_date, exceeds_by
from skyledger.operators import tracks
from skyledger.operators.cleaning import MAX_VELOCITY
from skyledger.operators.grouping import join_lookup
from skyledger.operators.sequences import OrderedScan

# The transponder codes that are reserved worldwide for emergencies.
EMERGENCY_CODES = {
    "unlawful_interference": "7500",
    "radio_failure": "7600",
    "general_emergency": "7700",
}

# An airline's callsign is its three-letter designator, followed by a flight number.
_AIRLINE_CODE_PATTERN = r"\A([A-Z]{3})\d"


def emergency_episodes(
    reports: DataFrame, max_gap_seconds: int = tracks.MAX_GAP_SECONDS
) -> DataFrame:
    """Sessionize each aircraft's emergency squawks into episodes, keeping the first callsign of each.

    An episode ends at a gap longer than ``max_gap_seconds``, or at a poll in which the aircraft sent only other
    codes. A single-poll episode is often a false alarm from the crew passing through the code while changing squawk.
    """

    def is_episode_start(previous: Column, current: Column) -> Column:
        exceeds_gap = exceeds_by(
            current["snapshot_time"], previous["snapshot_time"], max_gap_seconds
        )
        return (exceeds_gap | ~previous["is_sent"]).cast("int")

    squawk = col("squawk")
    emergency_squawks = (
        reports.filter(squawk.isin(*EMERGENCY_CODES.values()))
        .select("icao24", squawk)
        .distinct()
    )
    squawk_reports = reports.dropna(subset=["icao24", "squawk"]).withColumnRenamed(
        "squawk", "sent"
    )
    scan = OrderedScan(
        ["icao24", "squawk"],
        "snapshot_time",
        ["callsign", "is_sent"],
        ties=[desc("is_sent"), "snapshot_id", "pos"],
        totals={"episode_no": is_episode_start},
    )
    return (
        scan.over(
            join_lookup(squawk_reports, emergency_squawks, ["icao24"]).withColumn(
                "is_sent", col("sent") == squawk
            )
        )
        .filter("is_sent")
        .groupBy("icao24", squawk, "episode_no")
        .agg(
            first_matching_label(
                {label: squawk == code for label, code in EMERGENCY_CODES.items()}
            ).alias("meaning"),
            normalize_text(min_by("callsign", "snapshot_time")).alias("callsign"),
            F.min("snapshot_time").alias("first_poll_time"),
            F.max("snapshot_time").alias("last_poll_time"),
            count("*").alias("polls"),
        )
        .drop("episode_no")
    )


def aggregate_airline_activity(reports: DataFrame) -> DataFrame:
    """Aggregate airborne aircraft, flights started, flight time and distance per day and airline.

    Each track segment is attributed to the day on which it ends. A segment faster than ``MAX_VELOCITY``
    indicates a position error and is excluded from the time and distance totals.
    """
    segment_seconds = tracks.seconds_between(col("previous"), tracks.current_fix())
    is_valid_segment = col("continues_leg") & (
        col("step_km") * 1000 <= segment_seconds * MAX_VELOCITY
    )
    airline = regexp_extract(normalize_text("callsign"), _AIRLINE_CODE_PATTERN, 1)
    return (
        tracks.assign_flight_legs(reports, "callsign")
        .withColumns(
            {"flight_date": epoch_to_date("time_position"), "airline": airline}
        )
        .filter(col("flight_date").isNotNull() & (col("airline") != ""))
        .groupBy("flight_date", "airline")
        .agg(
            count_distinct("icao24").alias("aircraft"),
            count_if(~col("continues_leg")).alias("flights"),
            F.sum(when(is_valid_segment, segment_seconds).otherwise(0)).alias(
                "flown_seconds"
            ),
            F.sum(when(is_valid_segment, col("step_km")).otherwise(0)).alias(
                "flown_km"
            ),
        )
    )


def aggregate_turnarounds(
    reports: DataFrame, max_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Aggregate the count and duration of turnarounds between flights per one-degree grid cell.

    A turnaround runs from one airborne fix to the next, with a ground fix in between, so it overstates
    ground time by about one poll interval. Stops longer than ``max_seconds`` are excluded as parking.
    """
    last_airborne_fix = col("approach")
    last_ground_fix = col("stand")
    is_turnaround_end = ~col("on_ground") & (
        last_ground_fix["time_position"] > last_airborne_fix["time_position"]
    )
    duration = tracks.seconds_between(last_airborne_fix, tracks.current_fix())
    fix_predicates = {"approach": tracks.is_in_the_air, "stand": tracks.is_on_ground}
    return (
        tracks.scan_tracks(reports, "on_ground", latest=fix_predicates)
        .filter(
            is_turnaround_end
            & tracks.follows_within(
                last_airborne_fix, tracks.current_fix(), max_seconds
            )
        )
        .withColumn("cell", geo.grid_cell(last_ground_fix))
        .groupBy("cell.lat_cell", "cell.lon_cell")
        .agg(
            count("*").alias("stops"),
            F.min(duration).alias("min_seconds"),
            avg(duration).alias("avg_seconds"),
        )
    )
