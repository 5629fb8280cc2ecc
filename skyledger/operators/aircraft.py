"""Aircraft-level aggregations over cleaned reports from multiple snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from skyledger import schemas
from skyledger.functions import geo
from skyledger.functions.text import normalize_text
from skyledger.functions.times import epoch_to_date
from skyledger.operators.sequences import OrderedScan, increment_on_change

POSITION_KEY = ("icao24", "time_position")


def aggregate_aircraft_days(silver: DataFrame) -> DataFrame:
    """Count ``sightings`` per aircraft, day and country.

    ``is_new`` flags an aircraft's first day, and ``is_back`` flags one also seen the previous day.
    Reports are pre-aggregated before the per-aircraft window functions are applied.
    """
    flight_date = col("flight_date")
    aircraft_window = Window.partitionBy("icao24").orderBy("day_no")
    return (
        silver.withColumn("flight_date", epoch_to_date("time_position"))
        .filter(col("icao24").isNotNull() & flight_date.isNotNull())
        .groupBy("icao24", flight_date, "origin_country")
        .agg(unix_date(flight_date).alias("day_no"), count("*").alias("sightings"))
        .withColumns(
            {
                "is_new": flight_date == F.min(flight_date).over(aircraft_window),
                "is_back": count("*").over(aircraft_window.rangeBetween(-1, -1)) > 0,
            }
        )
        .drop("day_no")
    )


def count_daily_aircraft(aircraft_days: DataFrame) -> DataFrame:
    """Roll up :func:`aggregate_aircraft_days` into sighting and aircraft counts per day and country."""
    return aircraft_days.groupBy("flight_date", "origin_country").agg(
        F.sum("sightings").alias("sightings"),
        count("*").alias("aircraft"),
        count_if("is_new").alias("new_aircraft"),
        count_if("is_back").alias("seen_day_before"),
    )


def build_position_history(silver: DataFrame) -> DataFrame:
    """Deduplicate positions, keeping the first report of each with its occurrence count and last snapshot ID."""
    non_key_columns = [
        name for name in schemas.SILVER.names if name not in POSITION_KEY
    ]
    return (
        silver.filter(col("icao24").isNotNull() & col("time_position").isNotNull())
        .groupBy(*POSITION_KEY)
        .agg(
            min_by(struct(*non_key_columns), "snapshot_id").alias("first"),
            count("*").alias("times_seen"),
            F.max("snapshot_id").alias("last_snapshot_id"),
        )
        .select("*", "first.*")
        .select(*schemas.SILVER.names, "times_seen", "last_snapshot_id")
    )


def build_country_history(
    silver: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of the country reported by each ICAO address.

    ``like`` is a cheaper DataFrame to scan for skewed keys, such as the reports before cleaning.
    """
    scan = OrderedScan(
        ["icao24"],
        "snapshot_id",
        ["origin_country"],
        totals={"version_no": increment_on_change("origin_country")},
    )
    versioned = scan.over(silver, like)
    return versioned.groupBy(
        "icao24", col("version_no").cast("int").alias("version_no"), "origin_country"
    ).agg(
        F.min("snapshot_id").alias("first_snapshot_id"),
        F.max("snapshot_id").alias("last_snapshot_id"),
        count("*").alias("sightings"),
        bool_or(col("next").isNull()).alias("is_current"),
    )


def find_shared_addresses(reports: DataFrame) -> DataFrame:
    """Find ICAO addresses shared by several aircraft, indicated by multiple callsigns in one snapshot.

    Requires uncleaned reports: cleaning deduplicates by address, which removes the ``hidden_sightings``.
    """
    callsign_count = col("callsigns")
    return (
        reports.filter(col("icao24").isNotNull())
        .groupBy("snapshot_id", "icao24")
        .agg(count_distinct(normalize_text("callsign")).alias("callsigns"))
        .filter(callsign_count > 1)
        .groupBy("icao24")
        .agg(
            count("*").alias("shared_polls"),
            F.sum(callsign_count - 1).alias("hidden_sightings"),
            F.max(callsign_count).alias("most_at_once"),
        )
    )


def build_density_grid(silver: DataFrame) -> DataFrame:
    """Aggregate traffic per day and one-degree grid cell, including each cell's most frequent country.

    Grouping sets count each cell by aircraft and by country in one pass; a second pass rolls up the counts.
    """
    cell_key = ["flight_date", "lat_cell", "lon_cell"]
    binned_reports = (
        silver.withColumn("flight_date", epoch_to_date("time_position"))
        .filter(geo.has_position() & col("flight_date").isNotNull())
        .withColumn("cell", geo.grid_cell(geo.point()))
        .select("*", "cell.*")
    )
    counts = binned_reports.groupingSets(
        [[*cell_key, "icao24"], [*cell_key, "origin_country"]],
        *cell_key,
        "icao24",
        "origin_country"
    ).agg(
        count("*").alias("sightings"),
        count_if("on_ground").alias("on_ground"),
        F.sum("baro_altitude").alias("altitude_sum"),
        count("baro_altitude").alias("altitudes"),
    )
    is_country_group = col("origin_country").isNotNull()
    totals = {
        name: F.sum(when(is_country_group, col(name)))
        for name in ("sightings", "on_ground", "altitude_sum", "altitudes")
    }
    top_country = F.min(
        when(is_country_group, struct(-col("sightings"), "origin_country"))
    )
    return counts.groupBy(*cell_key).agg(
        totals["sightings"].alias("sightings"),
        count("icao24").alias("aircraft"),
        totals["on_ground"].alias("on_ground_count"),
        try_divide(totals["altitude_sum"], totals["altitudes"]).alias("avg_altitude"),
        top_country["origin_country"].alias("top_country"),
    )
