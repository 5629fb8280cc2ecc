"""Rankings, trends and dashboard data from the staging table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import dashboard, search, trends, views
from skyledger.plans.lake import Lake
from skyledger.plans.reports import publish_dashboard
from skyledger.queries import AS_OF
from skyledger.sources.datasets import read_dataset
from skyledger.sources.scratch import new_scratch_path


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "staging_metrics")


def country_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic per day and country, and rank the countries within each day."""
    return views.country_daily_summary(_staging(spark, data_dir))


def rolling_24h_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each country's traffic, mean speed and latest load time over the trailing 24 hours."""
    return views.rolling_24h_activity(_staging(spark, data_dir), as_of)


def today_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's summary per country, sorted by descending flight count."""
    return views.get_today_summary(_staging(spark, data_dir), as_of)


def rank_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by flight count within each day."""
    daily_summary = country_daily_summary(spark, data_dir)
    return daily_summary.select(
        "flight_date", "origin_country", "total_flights", "rank_by_volume"
    )


def top_countries_today(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Name the five countries with most traffic today."""
    return views.get_busiest_countries(today_summary(spark, data_dir, as_of))


def top_countries_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries per day, including ties."""
    return views.filter_top_ranked(country_daily_summary(spark, data_dir))


def fastest_countries_today(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's top five countries by mean speed."""
    return views.get_fastest_countries(today_summary(spark, data_dir, as_of))


def total_flights_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the total flight count over the trailing 24 hours."""
    return views.total_flights(rolling_24h_activity(spark, data_dir, as_of))


def active_countries_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the countries with at least one window in the trailing 24 hours."""
    return views.count_active_countries(rolling_24h_activity(spark, data_dir, as_of))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total traffic per day."""
    return views.compute_daily_trend(_staging(spark, data_dir))


def load_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check whether the staging table has been loaded recently."""
    return views.check_load_freshness(
        rolling_24h_activity(spark, data_dir, as_of), as_of
    )


def country_index(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge today's summary and the 24-hour activity into one row per country."""
    return dashboard.build_country_index_from_staging(_staging(spark, data_dir), as_of)


def country_index_json(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Serialize the country index as JSON that is safe to embed in a web page."""
    return country_index(spark, data_dir, as_of).select(
        "origin_country", dashboard.entry_json()
    )


def dashboard_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the dashboard's four KPIs."""
    return dashboard.compute_kpis(country_index(spark, data_dir, as_of))


def top_volume_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the flight count and mean speed of today's ten busiest countries."""
    return dashboard.get_top_volume_series(country_index(spark, data_dir, as_of))


def top_rolling_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ten busiest countries over the trailing 24 hours."""
    return dashboard.get_top_rolling_activity(country_index(spark, data_dir, as_of))


def country_names(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the country names in the search index."""
    return dashboard.get_country_names(country_index(spark, data_dir, as_of))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Publish the dashboard's KPIs, lists and search index as the latest report, and return it."""
    today = today_summary(spark, data_dir, as_of)
    rolling = rolling_24h_activity(spark, data_dir, as_of)
    target = Lake(spark, store or new_scratch_path(spark, "dashboard")).dashboard
    return publish_dashboard(target, today, rolling, as_of).select(
        dashboard.REPORT_SCHEMA.names
    )


def country_lookup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Match each search to a country by exact name, falling back to the prefix match with the most traffic."""
    searches = read_dataset(spark, data_dir, "country_searches")
    return search.match_searches_to_countries(
        searches, country_index(spark, data_dir, as_of)
    )


def lookup_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each search to the 24-hour traffic that had been loaded as of the search time."""
    return search.lookup_point_in_time(
        read_dataset(spark, data_dir, "country_searches"), _staging(spark, data_dir)
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by month and country, with subtotals."""
    return trends.traffic_rollup(_staging(spark, data_dir))


def rolling_24h_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour activity as of each stored window."""
    return trends.rolling_24h_history(_staging(spark, data_dir))


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change in each country's traffic, share and rank."""
    return trends.rank_changes(_staging(spark, data_dir))


def weekly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each country's typical traffic by weekday and hour."""
    return trends.weekly_traffic_profile(_staging(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with an anomalous drop or spike in a country's traffic."""
    return trends.traffic_anomalies(_staging(spark, data_dir))
