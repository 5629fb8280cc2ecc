"""Traffic trends over time, computed from the staging table.

The table has one row per time window and country, so it grows with time rather than with traffic.
Window functions partitioned by country therefore either run on daily aggregates or are also
partitioned by week.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    grouping_id,
    hour,
    lit,
    median,
    sort_array,
    to_date,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
)

from skyledger.functions.columns import first_matching_label
from skyledger.functions.numbers import (
    exact_decimal_sql,
    finite_or_null,
    floor_to,
    median_of_sorted,
)
from skyledger.functions.times import DAY_SECONDS, MICROS, timestamp_to_micros
from skyledger.operators.views import country_daily_summary

_DAY_MICROS = DAY_SECONDS * MICROS
_WEEK_MICROS = 7 * _DAY_MICROS


def traffic_rollup(staging: DataFrame) -> DataFrame:
    """Aggregate traffic by month and country, with subtotals and a flight-weighted mean speed."""
    velocity = finite_or_null("avg_velocity")
    flights = col("total_flights")
    grouping_levels = lit(["month_country", "month", "country", "all"])
    return (
        staging.withColumn("month_start", trunc(to_date("window_start"), "month"))
        .cube("month_start", "origin_country")
        .agg(
            get(grouping_levels, grouping_id().cast("int")).alias("level"),
            count("*").alias("windows"),
            F.sum(flights).alias("total_flights"),
            F.sum("on_ground_count").alias("total_on_ground"),
            try_divide(
                F.sum(velocity * flights), F.sum(when(velocity.isNotNull(), flights))
            ).alias("weighted_velocity"),
            F.max(finite_or_null("max_velocity")).alias("peak_velocity"),
        )
        .select(
            "level",
            "month_start",
            "origin_country",
            "windows",
            "total_flights",
            "total_on_ground",
            "weighted_velocity",
            "peak_velocity",
        )
    )


def rolling_24h_history(staging: DataFrame) -> DataFrame:
    """Compute each country's trailing 24-hour activity at every stored window.

    Each country's history is partitioned by week, with the preceding day replicated as lookback.
    Trailing sums are differences of running sums, which is exact for integers and decimals and
    avoids re-summing 289 windows for every row.
    """
    start_micros = col("moment")
    week_start = floor_to(start_micros, _WEEK_MICROS)
    week_window = Window.partitionBy("origin_country", "week").orderBy(start_micros)

    def trailing_sum(value: Column) -> Column:
        running_sum = F.sum(coalesce(value, lit(0)))
        expired_sum = running_sum.over(
            week_window.rangeBetween(Window.unboundedPreceding, -_DAY_MICROS - 1)
        )
        return running_sum.over(week_window) - coalesce(expired_sum, lit(0))

    decimal_velocity = expr(exact_decimal_sql("avg_velocity"))
    trailing_sums = (
        staging.withColumn("moment", timestamp_to_micros("window_start"))
        .withColumn(
            "week",
            explode(
                array_distinct(
                    array(
                        week_start, floor_to(start_micros + _DAY_MICROS, _WEEK_MICROS)
                    )
                )
            ),
        )
        .withColumns(
            {
                "windows": trailing_sum(lit(1)),
                "flights_last_24h": trailing_sum(col("total_flights")),
                "speeds": trailing_sum(
                    finite_or_null("avg_velocity").isNotNull().cast("int")
                ),
                "exact_sum": trailing_sum(decimal_velocity),
            }
        )
        .filter(col("week") == week_start)
    )
    return trailing_sums.select(
        "window_start",
        "origin_country",
        "windows",
        "flights_last_24h",
        F.round(try_divide("exact_sum", "speeds"), 2)
        .cast("double")
        .alias("avg_velocity_last_24h"),
    )


def rank_changes(staging: DataFrame) -> DataFrame:
    """Compute each country's share of daily traffic and its day-over-day change in flights and rank."""
    flights = col("total_flights")
    rank = col("rank_by_volume")
    previous_day_window = (
        Window.partitionBy("origin_country")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(-1, -1)
    )
    return (
        country_daily_summary(staging)
        .select("flight_date", "origin_country", flights, rank)
        .withColumn(
            "traffic_share",
            try_divide(flights, F.sum(flights).over(Window.partitionBy("flight_date"))),
        )
        .withColumns(
            {
                "flights_change": flights - F.max(flights).over(previous_day_window),
                "places_gained": F.max(rank).over(previous_day_window) - rank,
            }
        )
    )


def weekly_traffic_profile(staging: DataFrame) -> DataFrame:
    """Compute typical flights per window by country, weekday (Monday is 1) and hour, flagging each country's peak."""
    profile = staging.groupBy(
        "origin_country",
        (weekday("window_start") + 1).alias("day_of_week"),
        hour("window_start").alias("hour_of_day"),
    ).agg(
        count("*").alias("windows"),
        avg("total_flights").alias("mean_flights"),
        median("total_flights").alias("median_flights"),
        try_divide(F.sum("on_ground_count"), F.sum("total_flights")).alias(
            "ground_share"
        ),
    )
    peak = F.max("median_flights").over(Window.partitionBy("origin_country"))
    return profile.withColumn("is_peak", col("median_flights") == peak)


def traffic_anomalies(
    staging: DataFrame, history_days: int = 28, min_days: int = 7, factor: float = 2.0
) -> DataFrame:
    """Find days when a country's median flights per window differs from its baseline by more than ``factor`` times.

    Medians make both the daily value and the trailing baseline robust to a single overwritten window
    or outlier day.
    """
    daily_median = col("day_level")
    baseline = col("baseline")
    baseline_window = (
        Window.partitionBy("origin_country")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(-history_days, -1)
    )
    return (
        staging.groupBy(to_date("window_start").alias("flight_date"), "origin_country")
        .agg(median("total_flights").alias("day_level"))
        .withColumn(
            "levels", sort_array(collect_list(daily_median).over(baseline_window))
        )
        .withColumns(
            {
                "baseline": median_of_sorted("levels"),
                "baseline_days": array_size("levels"),
            }
        )
        .withColumn(
            "direction",
            first_matching_label(
                {
                    "surge": daily_median > baseline * factor,
                    "drop": daily_median < baseline / factor,
                }
            ),
        )
        .filter((col("baseline_days") >= min_days) & col("direction").isNotNull())
        .drop("levels")
    )
