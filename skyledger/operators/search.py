"""Country matching and point-in-time traffic lookups for user searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    left,
    lit,
    lower,
    sequence,
    transform,
)

from skyledger.functions.columns import first_matching_label
from skyledger.functions.numbers import floor_to
from skyledger.functions.text import normalize_search_term
from skyledger.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MICROS,
    timestamp_to_micros,
)
from skyledger.operators.grouping import first_per_key, join_lookup, salt_hot_keys

_HOUR_MICROS = HOUR_SECONDS * MICROS
_DAY_MICROS = DAY_SECONDS * MICROS

_JOIN_PREFIX_LENGTH = 12


def match_searches_to_countries(
    searches: DataFrame, country_index: DataFrame
) -> DataFrame:
    """Match each search to a country by exact name, falling back to the prefix match with the most flights.

    Each distinct search term is resolved once. An equi-join on its prefix narrows the names to a
    few candidates, and only those are compared with the full term.
    """
    name, term = col("name"), col("term")
    terms = searches.select(
        "search_id", normalize_search_term("search_text").alias("term")
    )
    prefixes = transform(
        sequence(lit(1), lit(_JOIN_PREFIX_LENGTH)), lambda length: left(name, length)
    )
    country_prefixes = (
        country_index.select(
            "origin_country", "total_flights_today", "flights_last_24h"
        )
        .withColumn("name", lower("origin_country"))
        .withColumn("beginning", explode(array_distinct(prefixes)))
    )
    join_condition = (
        left(term, lit(_JOIN_PREFIX_LENGTH)) == col("beginning")
    ) & name.startswith(term)
    candidates = (
        terms.select(term)
        .distinct()
        .join(country_prefixes, join_condition)
        .withColumn("is_exact", term == name)
    )
    ranking_order = [
        desc("is_exact"),
        col("total_flights_today").isNull(),
        coalesce("total_flights_today", "flights_last_24h").desc(),
        "origin_country",
    ]
    best_matches = first_per_key(candidates, ["term"], ranking_order)
    outcome_rules = {
        "blank": col("term").isNull(),
        "exact": col("is_exact"),
        "prefix": ~col("is_exact"),
    }
    return join_lookup(terms, best_matches, ["term"], "left").select(
        "search_id",
        first_matching_label(outcome_rules, otherwise="no_data").alias("outcome"),
        "origin_country",
        "total_flights_today",
        "flights_last_24h",
    )


def lookup_point_in_time(searches: DataFrame, staging: DataFrame) -> DataFrame:
    """Join each search to its country's 24-hour traffic, using only the data loaded as of the search time.

    A window is valid from the later of its start and load times until 24 hours after its start.
    That interval is split into hourly buckets. Windows covering a whole bucket are pre-aggregated into one
    row, so a search joins only to that row and to windows that become valid or expire within its hour.
    Hot (term, hour) keys are salted to spread their searches across all tasks.
    """
    search_events = searches.select(
        "search_id",
        normalize_search_term("search_text").alias("term"),
        timestamp_to_micros("searched_at").alias("moment"),
    ).withColumn("hour", floor_to("moment", _HOUR_MICROS))

    valid_from = col("since")
    valid_to = col("until")
    hour = col("hour")
    validity_intervals = staging.select(
        lower("origin_country").alias("term"),
        timestamp_to_micros(greatest("window_start", "load_time")).alias("since"),
        (timestamp_to_micros("window_start") + _DAY_MICROS).alias("until"),
        "total_flights",
        "load_time",
    )
    min_search_time = search_events.agg(F.min("moment")).scalar()
    hourly_buckets = (
        validity_intervals.filter(
            (valid_from <= valid_to) & (valid_to >= min_search_time)
        )
        .withColumn(
            "hour",
            explode(
                sequence(
                    floor_to(valid_from, _HOUR_MICROS), valid_to, lit(_HOUR_MICROS)
                )
            ),
        )
        .groupBy(
            "term",
            hour,
            greatest(valid_from, hour).alias("since"),
            least(valid_to, hour + _HOUR_MICROS).alias("until"),
        )
        .agg(
            count("*").alias("windows"),
            F.sum("total_flights").alias("flights"),
            F.max("load_time").alias("load_time"),
        )
    )
    search_events, hourly_buckets = salt_hot_keys(
        search_events, hourly_buckets, ["term", "hour"], "search_id"
    )
    hourly_buckets = hourly_buckets.withColumnsRenamed(
        {"term": "name", "hour": "piece_hour", "salt": "piece_salt"}
    )
    join_condition = expr(
        "term = name AND hour = piece_hour AND salt = piece_salt AND moment BETWEEN since AND until"
    )
    return (
        search_events.join(hourly_buckets, join_condition, "left")
        .groupBy("search_id")
        .agg(
            coalesce(F.sum("windows"), lit(0)).alias("windows"),
            coalesce(F.sum("flights"), lit(0)).alias("flights_last_24h"),
            F.max("load_time").alias("last_loaded_at"),
        )
    )
