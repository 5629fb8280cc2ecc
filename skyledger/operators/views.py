"""The daily and rolling analytics views over the staging table, and their standard queries.

Totals count observations rather than distinct aircraft, and means are unweighted means of window
means. The measures are SQL strings because they are shared with the catalog's view definitions.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    rank,
    struct,
    to_date,
    when,
)

from skyledger.functions.columns import ColumnOrName, as_column
from skyledger.functions.numbers import finite_or_null_sql, rounded_mean_sql
from skyledger.functions.times import timestamp_literal, to_utc
from skyledger.schemas import MEASURES

ROLLING_PERIOD = timedelta(hours=24)
STALE_AFTER = timedelta(minutes=40)


def _daily_measures_sql(prefix: str = "") -> dict[str, str]:
    return {
        "total_flights": f"sum({prefix}total_flights)",
        "avg_velocity": rounded_mean_sql(f"{prefix}avg_velocity", 2),
        "peak_velocity": f"max({finite_or_null_sql(f'{prefix}max_velocity')})",
        "avg_altitude": rounded_mean_sql(f"{prefix}avg_altitude", 1),
        "total_on_ground": f"sum({prefix}on_ground_count)",
    }


DAILY_MEASURES = _daily_measures_sql()

ROLLING_MEASURES = {
    "flights_last_24h": "sum(total_flights)",
    "avg_velocity_last_24h": rounded_mean_sql("avg_velocity", 2),
    "last_loaded_at": "max(load_time)",
}


def _to_agg_columns(measures: dict[str, str]) -> list[Column]:
    return [expr(sql).alias(name) for name, sql in measures.items()]


def filter_windows_between(
    staging: DataFrame, start: datetime, end: datetime = datetime.max
) -> DataFrame:
    """Keep windows starting between ``start`` and ``end`` inclusive, with partition pruning on stored tables."""
    if "flight_date" in staging.columns:
        staging = staging.filter(
            f"flight_date BETWEEN DATE '{start.date()}' AND DATE '{end.date()}'"
        )
    return staging.filter(
        col("window_start").between(timestamp_literal(start), timestamp_literal(end))
    )


def filter_windows_by_date(staging: DataFrame, day: date) -> DataFrame:
    """Keep windows that start on ``day``."""
    return filter_windows_between(
        staging, datetime.combine(day, time.min), datetime.combine(day, time.max)
    )


def rank_by_volume(daily_summary: DataFrame) -> DataFrame:
    """Rank countries by total flights within each day. Ties share a rank and leave a gap after it."""
    rank_window = Window.partitionBy("flight_date").orderBy(desc("total_flights"))
    return daily_summary.withColumn("rank_by_volume", rank().over(rank_window))


def country_daily_summary(staging: DataFrame) -> DataFrame:
    """Compute traffic, speed, altitude and rank per day and country."""
    grouped = staging.groupBy(
        to_date("window_start").alias("flight_date"), "origin_country"
    )
    return rank_by_volume(grouped.agg(*_to_agg_columns(DAILY_MEASURES)))


def get_today_summary(staging: DataFrame, as_of: datetime) -> DataFrame:
    """Return the daily summary for the UTC date of ``as_of``, sorted by total flights descending."""
    today_summary = country_daily_summary(
        filter_windows_by_date(staging, to_utc(as_of).date())
    )
    return today_summary.orderBy(desc("total_flights"), "origin_country")


def rolling_24h_activity(staging: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each country's traffic, mean speed and latest load time since 24 hours before ``as_of``."""
    recent_windows = filter_windows_between(staging, to_utc(as_of) - ROLLING_PERIOD)
    activity = recent_windows.groupBy("origin_country").agg(
        *_to_agg_columns(ROLLING_MEASURES)
    )
    return activity.orderBy(desc("flights_last_24h"), "origin_country")


def aggregate_rolling_and_today(staging: DataFrame, as_of: datetime) -> DataFrame:
    """Compute both views in a single scan and aggregation, since today falls within the last 24 hours.

    The daily columns are null for countries with no windows today.
    """
    is_today = to_date("window_start") == to_date(timestamp_literal(as_of))
    recent_windows = filter_windows_between(staging, to_utc(as_of) - ROLLING_PERIOD)
    with_today = recent_windows.withColumn(
        "today", when(is_today, struct("window_start", *MEASURES))
    )
    measures = {
        "flight_date": "DATE(max(today.window_start))",
        **_daily_measures_sql("today."),
        **ROLLING_MEASURES,
    }
    ranked = rank_by_volume(
        with_today.groupBy("origin_country").agg(*_to_agg_columns(measures))
    )
    return ranked.withColumn(
        "rank_by_volume", when(isnotnull("flight_date"), col("rank_by_volume"))
    )


def get_top_countries(view: DataFrame, measure: str, limit: int) -> DataFrame:
    """Return the top ``limit`` countries by ``measure``, with nulls last and ties broken by name."""
    return view.orderBy(desc_nulls_last(measure), "origin_country").limit(limit)


def get_busiest_countries(today_summary: DataFrame, limit: int = 5) -> DataFrame:
    """Return the countries with the most flights in a single day's summary, with their ranks."""
    ranked = today_summary.select("origin_country", "total_flights", "rank_by_volume")
    return get_top_countries(ranked, "total_flights", limit)


def get_fastest_countries(today_summary: DataFrame, limit: int = 5) -> DataFrame:
    """Return the countries with the highest mean speed in a single day's summary."""
    return get_top_countries(
        today_summary.select("origin_country", "avg_velocity"), "avg_velocity", limit
    )


def filter_top_ranked(daily_summary: DataFrame, max_rank: int = 5) -> DataFrame:
    """Keep each day's countries ranked ``max_rank`` or better. Ties can yield more than ``max_rank`` rows per day."""
    ranked = daily_summary.select(
        "flight_date", "origin_country", "total_flights", "rank_by_volume"
    )
    return ranked.filter(col("rank_by_volume") <= max_rank)


def compute_daily_trend(staging: DataFrame) -> DataFrame:
    """Sum flights per day across all countries, sorted by date ascending."""
    grouped = staging.groupBy(to_date("window_start").alias("flight_date"))
    return grouped.agg(F.sum("total_flights").alias("total_flights")).orderBy(
        "flight_date"
    )


def total_flights(rolling_view: DataFrame) -> DataFrame:
    """Sum the rolling view's flights into a single row. The total is null if the view is empty."""
    return rolling_view.agg(F.sum("flights_last_24h").alias("total_flights"))


def count_active_countries(rolling_view: DataFrame) -> DataFrame:
    """Count the countries in the rolling view."""
    return rolling_view.agg(count("origin_country").alias("countries"))


def is_stale(
    timestamp: ColumnOrName, as_of: datetime, tolerance: timedelta = STALE_AFTER
) -> Column:
    """Return whether ``timestamp`` is null or more than ``tolerance`` before ``as_of``."""
    return coalesce(
        as_column(timestamp) < timestamp_literal(as_of - tolerance), lit(True)
    )


def check_load_freshness(
    rolling_view: DataFrame, as_of: datetime, tolerance: timedelta = STALE_AFTER
) -> DataFrame:
    """Return the latest load time in the rolling view and whether it is stale."""
    latest_load = rolling_view.agg(F.max("last_loaded_at").alias("last_loaded_at"))
    return latest_load.withColumn(
        "is_stale", is_stale("last_loaded_at", as_of, tolerance)
    )
