"""Aircraft, track and route network queries over the report archive."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import aircraft, network, operations, proximity, tracks
from skyledger.operators.cleaning import clean_archive, clean_states
from skyledger.operators.grouping import transform_by_key
from skyledger.sources.datasets import read_dataset
from skyledger.sources.scratch import new_scratch_path
from skyledger.sources.table import save_result


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "state_vectors")


def distinct_aircraft_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct aircraft per day and country, split into new and returning."""
    aircraft_days_df = transform_by_key(
        _read_archive(spark, data_dir),
        ["icao24"],
        lambda df: aircraft.aggregate_aircraft_days(clean_states(df)),
    )
    return aircraft.count_daily_aircraft(aircraft_days_df)


def cross_poll_dedup(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Deduplicate positions across overlapping polls and save the position history."""
    reports_df = _read_archive(spark, data_dir)
    history_df = transform_by_key(
        reports_df,
        ["icao24"],
        lambda df: aircraft.build_position_history(clean_states(df)),
    )
    return save_result(history_df, store or new_scratch_path(spark, "positions"))


def aircraft_country_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build and save the history of reported countries for each aircraft address."""
    reports_df = _read_archive(spark, data_dir)
    history_df = aircraft.build_country_history(
        transform_by_key(reports_df, ["icao24"], clean_states), like=reports_df
    )
    return save_result(history_df, store or new_scratch_path(spark, "countries"))


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses used by multiple aircraft at once, and the reports that deduplication drops as a result."""
    return aircraft.find_shared_addresses(_read_archive(spark, data_dir))


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic on a one-degree grid, with the top country in each cell."""
    return aircraft.build_density_grid(clean_archive(_read_archive(spark, data_dir)))


def aircraft_tracks(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build and save each aircraft's track, with the time and distance between consecutive positions."""
    return save_result(
        tracks.aircraft_tracks(_read_archive(spark, data_dir)),
        store or new_scratch_path(spark, "tracks"),
    )


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment tracks into flight legs, with their duration, distance and maximum altitude."""
    return tracks.flight_legs(_read_archive(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find position outliers whose implied inbound and outbound speeds are both implausible."""
    return tracks.position_jumps(_read_archive(spark, data_dir))


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each aircraft's track to five-minute intervals by interpolating between polls."""
    return tracks.resample(_read_archive(spark, data_dir))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per origin and destination."""
    return tracks.route_counts(_read_archive(spark, data_dir))


def airline_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate aircraft count, flight count, flight time and distance per airline and day."""
    return operations.aggregate_airline_activity(_read_archive(spark, data_dir))


def turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnaround times between consecutive flights per location."""
    return operations.aggregate_turnarounds(_read_archive(spark, data_dir))


def emergency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which an aircraft's transponder sent an emergency code."""
    return operations.emergency_episodes(_read_archive(spark, data_dir))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of airborne aircraft that were close to each other in the same poll."""
    return proximity.close_encounters(clean_archive(_read_archive(spark, data_dir)))


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group aircraft into connected components of each poll's close-encounter graph."""
    return proximity.encounter_groups(clean_archive(_read_archive(spark, data_dir)))


def airfield_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify airfields as connected regions of on-ground reports."""
    return network.discover_airfields(_read_archive(spark, data_dir))


def hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score locations by their centrality in the observed route network."""
    return network.rank_hubs(route_counts(spark, data_dir))


def route_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum leg count and shortest travel time from the busiest location to all others."""
    return network.compute_route_reachability(route_counts(spark, data_dir))
