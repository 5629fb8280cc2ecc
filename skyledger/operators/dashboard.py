"""Dashboard datasets built from today's summary and the rolling 24-hour view."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    desc_nulls_last,
    lit,
    replace,
    row_number,
    struct,
    to_json,
    when,
)

from skyledger.functions.times import format_timestamp
from skyledger.operators.views import (
    ROLLING_MEASURES,
    aggregate_rolling_and_today,
    get_top_countries,
)
from skyledger.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, schema

TOP_N = 10

REPORT_SCHEMA = schema(
    section=TEXT,
    place=INT,
    label=TEXT,
    amount=LONG,
    avg_velocity=DOUBLE,
    last_loaded_at=TIMESTAMP,
)

# Maps daily summary columns to their names in the country index.
TODAY_FIELDS = {
    "total_flights": "total_flights_today",
    "avg_velocity": "avg_velocity_today",
    "peak_velocity": "peak_velocity_today",
    "avg_altitude": "avg_altitude_today",
    "total_on_ground": "on_ground_today",
    "rank_by_volume": "rank_today",
}


def build_country_index(today: DataFrame, rolling: DataFrame) -> DataFrame:
    """Full outer join the two views on country. A view's columns are null for countries missing from it."""
    renamed = today.select(
        "origin_country", *(col(old).alias(new) for old, new in TODAY_FIELDS.items())
    )
    return renamed.join(rolling, "origin_country", "full")


def build_country_index_from_staging(staging: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the result of :func:`build_country_index` directly from the staging table, without a join."""
    country_metrics = aggregate_rolling_and_today(staging, as_of).withColumnsRenamed(
        TODAY_FIELDS
    )
    return country_metrics.select(
        "origin_country", *TODAY_FIELDS.values(), *ROLLING_MEASURES
    )


def entry_json() -> Column:
    """Serialize a country's index entry as JSON, escaped so it cannot close an enclosing ``<script>`` tag.

    A view's fields are omitted if the country is missing from it; null measures are written as null.
    """
    today = list(TODAY_FIELDS.values())
    rolling = [
        "flights_last_24h",
        "avg_velocity_last_24h",
        format_timestamp("last_loaded_at").alias("last_loaded_at"),
    ]

    def serialize_entry(fields: list) -> Column:
        return to_json(
            create_map("origin_country", struct(*fields)), {"ignoreNullFields": "false"}
        )

    json_text = (
        when(col("rank_today").isNull(), serialize_entry(rolling))
        .when(col("flights_last_24h").isNull(), serialize_entry(today))
        .otherwise(serialize_entry(today + rolling))
    )
    return replace(json_text, lit("</"), lit("<\\/")).alias("entry_json")


def compute_kpis(country_index: DataFrame) -> DataFrame:
    """Return one row with today's flight and country counts, the 24-hour flight count and the latest load time."""
    return country_index.agg(
        coalesce(F.sum("total_flights_today"), lit(0)).alias("flights_today"),
        count("rank_today").alias("countries_today"),
        coalesce(F.sum("flights_last_24h"), lit(0)).alias("flights_last_24h"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def get_top_volume_series(country_index: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return flight counts and average velocity for today's busiest countries, used by both charts."""
    today = country_index.filter(col("rank_today").isNotNull()).select(
        "origin_country",
        col("total_flights_today").alias("total_flights"),
        col("avg_velocity_today").alias("avg_velocity"),
    )
    return get_top_countries(today, "total_flights", limit)


def get_top_rolling_activity(country_index: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the countries with the most flights in the rolling 24-hour view."""
    rolling = country_index.filter(col("flights_last_24h").isNotNull()).select(
        "origin_country", *ROLLING_MEASURES
    )
    return get_top_countries(rolling, "flights_last_24h", limit)


def get_country_names(country_index: DataFrame) -> DataFrame:
    """Return all indexed country names, sorted, for the search box suggestions."""
    return country_index.select("origin_country").orderBy("origin_country")


def report(country_index: DataFrame) -> DataFrame:
    """Build the whole dashboard as one table, with the sections kpi, today, rolling and names.

    Rows in ``names`` hold the search index in ``entry_json``. ``country_index`` is read twice.
    """
    kpi_rows = compute_kpis(country_index).selectExpr(
        "'kpi' AS section",
        """stack(4,
            1, 'flights_today', flights_today, NULL,
            2, 'countries_today', countries_today, NULL,
            3, 'flights_last_24h', flights_last_24h, NULL,
            4, 'last_loaded', NULL, last_loaded_at
        ) AS (place, label, amount, last_loaded_at)""",
    )
    country_rows = country_index.select("*", entry_json()).selectExpr(
        "origin_country AS label",
        """stack(3,
            'today', total_flights_today, avg_velocity_today, NULL, NULL,
            'rolling', flights_last_24h, avg_velocity_last_24h, last_loaded_at, NULL,
            'names', NULL, NULL, NULL, entry_json
        ) AS (section, amount, avg_velocity, last_loaded_at, entry_json)""",
    )
    rank = row_number().over(
        Window.partitionBy("section").orderBy(desc_nulls_last("amount"), "label")
    )
    is_listed = (col("section") == "names") | (
        col("amount").isNotNull() & (col("place") <= TOP_N)
    )
    ranked_rows = country_rows.withColumn("place", rank).filter(is_listed)
    return kpi_rows.unionByName(ranked_rows, allowMissingColumns=True).select(
        *REPORT_SCHEMA.names, "entry_json"
    )
