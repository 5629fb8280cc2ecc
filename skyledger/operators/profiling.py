"""Exact profiling statistics for raw reports, used to check that the cleaning thresholds still fit the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    get,
    lit,
    posexplode,
    shiftright,
    sqrt,
    try_subtract,
    when,
)

from skyledger.functions.numbers import finite_or_null, floor_to
from skyledger.functions.times import (
    HOUR_SECONDS,
    POLL_SECONDS,
    epoch_to_date,
    epoch_to_timestamp,
)
from skyledger.operators.grouping import join_lookup
from skyledger.operators.sequences import OrderedScan
from skyledger.schemas import SENSOR_FIELDS

LATENESS_PERCENTILES = (50, 95, 99)


def field_profile(reports: DataFrame) -> DataFrame:
    """Profile each sensor field per day: null, non-finite, finite and distinct counts, min, max, mean and stddev.

    All statistics are derived from value frequencies, which the distinct count requires anyway. The
    weighted variance is expressed in terms of covariances, which, unlike a sum of squares, are
    numerically stable when the standard deviation is small relative to the mean.
    """
    raw = col("raw")
    value = col("value")
    count = col("count")

    def count_readings(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    weight = when(value.isNotNull(), count)
    mean = F.sum(weight * value) / F.sum(weight)
    variance = (
        covar_pop(weight * value, value) - mean * covar_pop(weight, value)
    ) / avg(weight)
    unpivoted_fields = posexplode(array(*SENSOR_FIELDS)).alias("field_no", "raw")
    return (
        reports.select(
            epoch_to_date("snapshot_time").alias("poll_date"), *SENSOR_FIELDS
        )
        .select("poll_date", unpivoted_fields)
        .groupBy("poll_date", "field_no", raw)
        .count()
        .withColumn("value", finite_or_null(raw))
        .groupBy(
            "poll_date", get(lit([*SENSOR_FIELDS]), "field_no").alias("field_name")
        )
        .agg(
            count_readings(raw.isNull()).alias("null_count"),
            count_readings(raw.isNotNull() & value.isNull()).alias("non_finite_count"),
            count_readings(value.isNotNull()).alias("finite_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            mean.alias("mean_value"),
            sqrt(F.abs(variance)).alias("stddev_value"),
        )
    )


def report_lateness(reports: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay between position time and poll time, per poll hour.

    Percentiles come from the cumulative counts of a delay histogram with one-second bins, which
    avoids sorting or buffering all of an hour's reports.
    """
    delay, count = col("delay"), col("count")
    histogram = (
        reports.select(
            floor_to("snapshot_time", HOUR_SECONDS).alias("hour"),
            try_subtract("snapshot_time", "time_position").alias("delay"),
        )
        .filter(col("hour").isNotNull() & delay.isNotNull())
        .groupBy("hour", delay)
        .count()
    )
    scan = OrderedScan(
        ["hour"],
        "delay",
        ["count"],
        totals={"at_or_below": lambda previous, current: current["count"]},
    )
    cumulative_counts = scan.over_chunks(histogram, shiftright(delay, 16))
    hourly_totals = histogram.groupBy("hour").agg(F.sum(count).alias("reports"))
    percentiles = (
        F.min(when(col("at_or_below") * 100 >= col("reports") * percent, delay)).alias(
            f"p{percent}_delay"
        )
        for percent in LATENESS_PERCENTILES
    )
    return (
        join_lookup(cumulative_counts, hourly_totals, ["hour"])
        .groupBy(epoch_to_timestamp("hour").alias("poll_hour"), "reports")
        .agg(
            *percentiles,
            F.max(delay).alias("max_delay"),
            F.sum(when(delay > POLL_SECONDS, count).otherwise(0)).alias("late_reports"),
            F.sum(when(delay < 0, count).otherwise(0)).alias("future_reports"),
        )
    )
