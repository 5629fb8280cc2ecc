"""Streaming jobs that aggregate traffic across polls from decoded reports.

A watermark would drop late-arriving polls, and without one the streaming state would grow
unbounded. Instead, each micro-batch writes partial aggregates to partitions that a retry
overwrites, and the affected results are recomputed from the partial aggregates for their time
range. The work per micro-batch depends on the time range it covers, not on the length of the history.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    try_divide,
)

from skyledger.functions.numbers import floor_to, nan_to_null
from skyledger.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    POLL_SECONDS,
    WINDOW_SECONDS,
    epoch_to_timestamp,
    exceeds_by,
    is_valid_epoch,
    is_on_dates,
    partition_date,
)
from skyledger.operators.cleaning import (
    MAX_VELOCITY,
    plausible_velocity,
    filter_valid_country,
)
from skyledger.schemas import DATE, DOUBLE, LONG, TEXT, TIMESTAMP, WINDOW_KEY, schema
from skyledger.sources.table import WriteLayout, Table
from skyledger.streaming.job import StreamJob

WINDOW_TRAFFIC = schema(
    window_start=TIMESTAMP,
    origin_country=TEXT,
    reports=LONG,
    aircraft=LONG,
    avg_velocity=DOUBLE,
    max_velocity=DOUBLE,
)

ROLLING_ACTIVITY = schema(
    period_end=TIMESTAMP,
    origin_country=TEXT,
    reports=LONG,
    avg_velocity=DOUBLE,
    last_poll_time=LONG,
)

_PARTIAL_AGGREGATE_SCHEMA = schema(
    date=DATE, epoch=LONG, slot=LONG, origin_country=TEXT
)
_AIRCRAFT_TOTALS_SCHEMA = schema(
    _PARTIAL_AGGREGATE_SCHEMA,
    icao24=TEXT,
    reports=LONG,
    velocity_sum=DOUBLE,
    velocities=LONG,
    max_velocity=DOUBLE,
)
_HALF_HOUR_TOTALS_SCHEMA = schema(
    _PARTIAL_AGGREGATE_SCHEMA,
    reports=LONG,
    velocity_sum=DOUBLE,
    velocities=LONG,
    last_poll_time=LONG,
)


def is_timely(tolerance_seconds: int = HOUR_SECONDS) -> Column:
    """Check that a report has an ``icao24`` and a position time within ``tolerance_seconds`` of its snapshot time."""
    too_old = exceeds_by("snapshot_time", "time_position", tolerance_seconds)
    too_far_ahead = exceeds_by("time_position", "snapshot_time", tolerance_seconds)
    return (
        col("icao24").isNotNull()
        & col("time_position").isNotNull()
        & ~too_old
        & ~too_far_ahead
    )


def _with_date_and_epoch(partial_agg_df: DataFrame, epoch_id: int) -> DataFrame:
    return partial_agg_df.withColumns(
        {"date": partition_date("slot"), "epoch": lit(epoch_id)}
    )


def _report_aggregates() -> list[Column]:
    velocity_aggs = F.sum("velocity").alias("velocity_sum"), count("velocity").alias(
        "velocities"
    )
    return [count("*").alias("reports"), *velocity_aggs]


def _get_batch_bounds(batch_df: DataFrame) -> Row:
    """Return a batch's ``first`` and ``last`` slot, its ``dates``, and adjacent ``dates_before``/``dates_after``."""
    first, last = col("first"), col("last")
    daily_df = batch_df.groupBy(partition_date("slot")).agg(
        F.min("slot").alias("first"), F.max("slot").alias("last")
    )
    time_cols = {
        "dates": first,
        "dates_before": first - DAY_SECONDS,
        "dates_after": last + DAY_SECONDS,
    }
    date_aggs = (
        collect_set(partition_date(time_col)).alias(name)
        for name, time_col in time_cols.items()
    )
    return daily_df.agg(
        F.min(first).alias("first"), F.max(last).alias("last"), *date_aggs
    ).first()


class WindowTraffic(StreamJob):
    """Aggregates reports, distinct aircraft and velocity per five-minute window and country across all polls.

    An exact distinct count needs the ICAO addresses, so each micro-batch writes one partial aggregate per
    window, country and aircraft. Only the affected windows and countries are recomputed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._sightings = Table(
            spark,
            f"{root}/sightings",
            _AIRCRAFT_TOTALS_SCHEMA,
            ["date", "epoch"],
            ["slot"],
            WriteLayout.UNSHUFFLED,
        )
        windows_table = Table(
            spark, f"{root}/windows", schema(WINDOW_TRAFFIC, date=DATE), ["date"]
        )
        super().__init__(root, windows_table, WINDOW_TRAFFIC.names)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        velocity = nan_to_null("velocity")
        is_valid = (
            is_timely()
            & is_valid_epoch("time_position")
            & coalesce(velocity <= MAX_VELOCITY, lit(True))
        )
        slot = floor_to("time_position", WINDOW_SECONDS).alias("slot")
        return stream_df.filter(is_valid).select(
            slot, "origin_country", "icao24", velocity.alias("velocity")
        )

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        key_cols = ["slot", "origin_country"]
        slots_by_date = dict(
            batch_df.groupBy(partition_date("slot")).agg(collect_set("slot")).collect()
        )
        if not slots_by_date:
            return
        per_aircraft = filter_valid_country(batch_df).groupBy(*key_cols, "icao24")
        aircraft_totals_df = per_aircraft.agg(
            *_report_aggregates(), F.max("velocity").alias("max_velocity")
        )
        self._sightings.overwrite(_with_date_and_epoch(aircraft_totals_df, epoch_id))

        current_df = self._sightings.read_partitions(
            [(day, epoch_id) for day in slots_by_date]
        )
        slots_sql = ", ".join(
            str(slot) for day_slots in slots_by_date.values() for slot in day_slots
        )
        prior_df = self._sightings.read_partitions(slots_by_date).filter(
            f"epoch < {epoch_id} AND slot IN ({slots_sql})"
        )
        windows_df = (
            current_df.unionByName(
                prior_df.join(
                    current_df.select(key_cols).distinct(), key_cols, "left_semi"
                )
            )
            .groupBy(key_cols)
            .agg(
                F.sum("reports").alias("reports"),
                count_distinct("icao24").alias("aircraft"),
                try_divide(F.sum("velocity_sum"), F.sum("velocities")).alias(
                    "avg_velocity"
                ),
                F.max("max_velocity").alias("max_velocity"),
            )
            .withColumns(
                {
                    "window_start": epoch_to_timestamp("slot"),
                    "date": partition_date("slot"),
                }
            )
        )
        self.result.upsert(windows_df, slots_by_date, WINDOW_KEY)


class RollingActivity(StreamJob):
    """Aggregates each country's activity over sliding 24-hour windows ending on the hour and half hour.

    Reports are pre-aggregated per half hour; only those totals are exploded into their 48 windows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._half_hours = Table(
            spark, f"{root}/half_hours", _HALF_HOUR_TOTALS_SCHEMA, ["date", "epoch"]
        )
        activity_table = Table(
            spark, f"{root}/activity", schema(ROLLING_ACTIVITY, date=DATE), ["date"]
        )
        super().__init__(root, activity_table, ROLLING_ACTIVITY.names)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(is_valid_epoch("snapshot_time"))
        return valid_df.select(
            "snapshot_time", "origin_country", plausible_velocity().alias("velocity")
        )

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        slot, end = col("slot"), col("end")
        slotted_df = batch_df.withColumn(
            "slot", floor_to("snapshot_time", POLL_SECONDS)
        )
        bounds = _get_batch_bounds(slotted_df)
        if not bounds.dates:
            return
        per_country = filter_valid_country(slotted_df).groupBy(slot, "origin_country")
        half_hour_totals_df = per_country.agg(
            *_report_aggregates(), F.max("snapshot_time").alias("last_poll_time")
        )
        self._half_hours.overwrite(_with_date_and_epoch(half_hour_totals_df, epoch_id))
        affected_dates = {*bounds.dates, *bounds.dates_after}
        periods_df = (
            self._half_hours.read_partitions(affected_dates.union(bounds.dates_before))
            .withColumn(
                "end",
                explode(
                    sequence(slot + POLL_SECONDS, slot + DAY_SECONDS, lit(POLL_SECONDS))
                ),
            )
            .filter(end.between(bounds.first, bounds.last + DAY_SECONDS))
            .groupBy(end, "origin_country")
            .agg(
                F.sum("reports").alias("reports"),
                try_divide(F.sum("velocity_sum"), F.sum("velocities")).alias(
                    "avg_velocity"
                ),
                F.max("last_poll_time").alias("last_poll_time"),
            )
            .withColumns(
                {"period_end": epoch_to_timestamp(end), "date": partition_date(end)}
            )
        )
        self.result.upsert(
            periods_df.filter(is_on_dates("date", affected_dates)),
            affected_dates,
            ["period_end", "origin_country"],
        )
