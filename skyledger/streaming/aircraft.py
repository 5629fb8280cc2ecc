"""Streaming jobs that track individual aircraft from decoded reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_add,
    try_subtract,
    when,
)

from skyledger.functions.numbers import floor_to, nan_to_null
from skyledger.functions.times import exceeds_by, partition_date
from skyledger.operators import tracks
from skyledger.operators.cleaning import latest_first_order
from skyledger.operators.grouping import first_per_key, join_lookup
from skyledger.operators.sequences import OrderedScan
from skyledger.schemas import ARCHIVE, DATE, LONG, TEXT, select_fields, schema
from skyledger.sources.change_log import ChangeLog
from skyledger.sources.scratch import SavedCopy
from skyledger.sources.table import Table
from skyledger.streaming.job import KeyedAggregateStream, StreamJob
from skyledger.streaming.traffic import is_timely

POSITIONS = select_fields(
    ARCHIVE, "icao24", "time_position", "snapshot_id", "pos", "latitude", "longitude"
)

LAST_REPORT = select_fields(
    ARCHIVE,
    "time_position",
    "snapshot_id",
    "latitude",
    "longitude",
    "baro_altitude",
    "on_ground",
)
LAST_POSITIONS = schema(schema(icao24=TEXT), LAST_REPORT, reports=LONG)

SESSIONS = schema(
    icao24=TEXT,
    first_contact=LONG,
    final_contact=LONG,
    reports=LONG,
    ground_reports=LONG,
)

GROUND_STATES = select_fields(
    ARCHIVE, "icao24", "snapshot_id", "snapshot_time", "on_ground"
)
GROUND_EVENTS = schema(
    icao24=TEXT,
    snapshot_id=LONG,
    event=TEXT,
    previous_snapshot_id=LONG,
    snapshot_time=LONG,
)


class PositionDeduplicationStream(StreamJob):
    """Appends aircraft positions, deduplicated across snapshots regardless of how late those arrive.

    The output table serves as the deduplication state. A position is valid only within an hour of
    its snapshot, so each micro-batch is checked against just a few hours of existing positions.
    """

    def __init__(self, spark: SparkSession, root: str):
        table_schema = schema(POSITIONS, date=DATE)
        positions_table = Table(
            spark,
            f"{root}/positions",
            table_schema,
            ["date"],
            sort_by=["time_position"],
        )
        super().__init__(root, positions_table, POSITIONS.names)
        self.set_aside = Table(
            spark, f"{root}/set_aside", table_schema, ["date"], sort_by=["snapshot_id"]
        )

    def prepare(self, reports_df: DataFrame) -> DataFrame:
        date = partition_date(
            when(is_timely(), col("time_position")).otherwise(col("snapshot_time"))
        )
        return reports_df.dropna(subset=["icao24", "time_position"]).select(
            *POSITIONS.names, date.alias("date"), is_timely().alias("timely")
        )

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        key_cols = ["time_position", "icao24"]
        self.result.append_new(
            first_per_key(batch_df.filter("timely"), key_cols, ["snapshot_id", "pos"]),
            key_cols,
        )
        self.set_aside.append_new(
            batch_df.filter("NOT timely").distinct(), ["snapshot_id", "pos"]
        )


class LastPositionStream(KeyedAggregateStream):
    """Maintains each aircraft's latest position for a live map. Streaming state is one row per aircraft."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            root,
            ChangeLog(spark, f"{root}/positions", LAST_POSITIONS, ["icao24"]),
            LAST_POSITIONS.names,
        )

    def prepare(self, reports_df: DataFrame) -> DataFrame:
        recency = struct("time_position", "snapshot_id", bitwise_not("pos"))
        return (
            tracks.filter_located_reports(reports_df)
            .withColumn("baro_altitude", nan_to_null("baro_altitude"))
            .groupBy("icao24")
            .agg(
                max_by(struct(*LAST_REPORT.names), recency).alias("newest"),
                count("*").alias("reports"),
            )
            .select("icao24", "newest.*", "reports")
        )


class ContactSessionStream(StreamJob):
    """Sessionizes each aircraft's reports into periods of continuous contact. A late report can merge two sessions.

    Sessions are partitioned by end date, so a micro-batch reads and rewrites only recent partitions.
    Its changes are committed in a single rewrite and tagged with the epoch ID, so a retry can detect
    that they were already applied.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_gap: int = tracks.MAX_GAP_SECONDS
    ):
        self._max_gap = max_gap
        sessions_table = Table(
            spark, f"{root}/sessions", schema(SESSIONS, epoch=LONG, date=DATE), ["date"]
        )
        super().__init__(root, sessions_table, SESSIONS.names)

    def prepare(self, reports_df: DataFrame) -> DataFrame:
        return reports_df.dropna(subset=["icao24", "last_contact"]).select(
            "icao24",
            col("last_contact").alias("first_contact"),
            col("last_contact").alias("final_contact"),
            lit(1).cast("long").alias("reports"),
            col("on_ground").eqNullSafe(True).cast("long").alias("ground_reports"),
        )

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        table = self.result
        table.recover()
        end_date = partition_date("final_contact")
        lookback_date = partition_date(
            try_subtract(F.min("first_contact"), lit(self._max_gap))
        )
        lookback_by_date = dict(batch_df.groupBy(end_date).agg(lookback_date).collect())
        if not lookback_by_date:
            return
        recent_df = table.read().filter(
            f"date >= DATE '{min(lookback_by_date.values())}'"
        )
        [last_epoch_id] = recent_df.agg(F.max("epoch")).first()
        if last_epoch_id == epoch_id:
            return
        candidates_df = (
            recent_df.limit(0)
            if last_epoch_id is None
            else self._within_reach(recent_df, batch_df)
        )
        # A merged session takes its end date from either a new report or an existing session.
        affected_dates = {*lookback_by_date, *table.partitions_of(candidates_df)}
        unchanged_df = table.read_partitions(affected_dates).join(
            candidates_df, ["icao24", "first_contact"], "left_anti"
        )
        merged_df = self._merge(candidates_df.select(SESSIONS.names).union(batch_df))
        table.rewrite(
            affected_dates,
            unchanged_df.unionByName(
                merged_df.withColumns({"epoch": lit(epoch_id), "date": end_date})
            ),
        )

    def _within_reach(self, sessions_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Return the existing sessions that new reports for the same aircraft could extend or merge."""
        bounds_df = batch_df.groupBy("icao24").agg(
            F.min("first_contact").alias("since"), F.max("final_contact").alias("until")
        )
        too_early = exceeds_by("since", "final_contact", self._max_gap)
        too_late = exceeds_by("first_contact", "until", self._max_gap)
        return (
            join_lookup(sessions_df, bounds_df, ["icao24"])
            .filter(~too_early & ~too_late)
            .select(sessions_df.columns)
        )

    def _merge(self, intervals_df: DataFrame) -> DataFrame:
        """Merge contact intervals that overlap or are within ``max_gap`` of each other into sessions.

        Time is split into buckets of ``max_gap`` seconds, so an aircraft's contacts within a bucket belong
        to one session. This pre-aggregates any number of reports into ordered, non-overlapping segments.
        """
        bucket, bucket_size = col("slot"), self._max_gap
        first_bucket = floor_to("first_contact", bucket_size)
        segments_df = (
            intervals_df.withColumn(
                "slot",
                explode(sequence(first_bucket, "final_contact", lit(bucket_size))),
            )
            .groupBy("icao24", "slot")
            .agg(
                F.min(greatest("first_contact", bucket)).alias("first_contact"),
                F.max(
                    least("final_contact", try_add(bucket, lit(bucket_size - 1)))
                ).alias("final_contact"),
                *(
                    F.sum(when(bucket == first_bucket, col(name))).alias(name)
                    for name in ("reports", "ground_reports")
                ),
            )
        )

        def starts_new_session(previous: Column, current: Column) -> Column:
            return exceeds_by(
                current["first_contact"], previous["final_contact"], bucket_size
            ).cast("int")

        return (
            OrderedScan(
                ["icao24"],
                "slot",
                SESSIONS.names[1:],
                totals={"session_no": starts_new_session},
            )
            .over(segments_df, like=intervals_df.withColumn("slot", first_bucket))
            .groupBy("icao24", "session_no")
            .agg(
                F.min("first_contact").alias("first_contact"),
                F.max("final_contact").alias("final_contact"),
                F.sum("reports").alias("reports"),
                F.sum("ground_reports").alias("ground_reports"),
            )
            .drop("session_no")
        )


class GroundEventStream(StreamJob):
    """Appends a takeoff or landing event whenever an aircraft's ground state changes between snapshots.

    Snapshots must arrive complete and in order; a snapshot older than an aircraft's stored state is
    ignored for that aircraft. Events are written before the state is updated, so none are lost on retry.
    """

    def __init__(self, spark: SparkSession, root: str):
        events_table = Table(
            spark,
            f"{root}/events",
            schema(GROUND_EVENTS, date=DATE),
            ["date"],
            ["snapshot_id"],
        )
        super().__init__(root, events_table, GROUND_EVENTS.names)
        self._states = ChangeLog(spark, f"{root}/states", GROUND_STATES, ["icao24"])

    def prepare(self, reports_df: DataFrame) -> DataFrame:
        return reports_df.dropna(subset=["icao24", "on_ground"]).select(
            *GROUND_STATES.names, "last_contact", "pos"
        )

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        self._states.table.recover()
        previous_states_df = self._states.read(among=batch_df)
        last_seen_df = previous_states_df.select(
            "icao24", col("snapshot_id").alias("seen_until")
        )
        new_reports_df = join_lookup(batch_df, last_seen_df, ["icao24"], "left").filter(
            "(snapshot_id > seen_until) IS NOT FALSE"
        )
        scan = OrderedScan(
            ["icao24"],
            "snapshot_id",
            ["snapshot_time", "on_ground"],
            ties=latest_first_order(),
        )
        states_df = scan.over(
            new_reports_df.unionByName(previous_states_df, allowMissingColumns=True),
            like=batch_df,
        ).select(
            *GROUND_STATES.names,
            col("previous.snapshot_id").alias("previous_snapshot_id"),
            (col("on_ground") != col("previous.on_ground")).alias("is_change"),
            col("next").isNull().alias("is_newest"),
        )
        event = when(col("on_ground"), "landing").otherwise("takeoff")
        with SavedCopy(states_df.filter("is_change OR is_newest")) as updates_df:
            events_df = updates_df.filter("is_change").withColumns(
                {"event": event, "date": partition_date("snapshot_time")}
            )
            self.result.append_new(events_df, ["snapshot_id", "icao24"])
            self._states.write(updates_df.filter("is_newest"), epoch_id)
