"""Feed health checks on raw snapshots: missed polls, duplicate payloads and volume drops."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sha2,
    sort_array,
    when,
)

from skyledger.functions.columns import evaluate_once
from skyledger.functions.numbers import floor_to, median_of_sorted
from skyledger.functions.times import (
    MICROS,
    POLL_SECONDS,
    timestamp_to_micros,
    epoch_to_timestamp,
    timestamp_literal,
)
from skyledger.operators.payloads import count_states
from skyledger.operators.sequences import OrderedScan, each_row
from skyledger.operators.views import is_stale

_POLLS_PER_BLOCK = 1024


def poll_gaps(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Find runs of half-hour slots with no snapshot, from each feed's first poll up to ``as_of``."""
    slot, cutoff = (
        (floor_to(timestamp_to_micros(timestamp), POLL_SECONDS * MICROS) / MICROS).cast(
            "long"
        )
        for timestamp in (col("landed_at"), timestamp_literal(as_of))
    )
    polled_slots = (
        snapshots.select("feed", slot.alias("slot"))
        .filter(col("slot") < cutoff)
        .distinct()
    )
    polls = OrderedScan(["feed"], "slot").over(polled_slots)
    start = col("slot") + POLL_SECONDS
    end = coalesce("next.slot", cutoff)
    return polls.filter(start < end).select(
        "feed",
        epoch_to_timestamp(start).alias("gap_start"),
        epoch_to_timestamp(end).alias("gap_end"),
        ((end - start) / POLL_SECONDS).cast("long").alias("missed_polls"),
        (end == cutoff).alias("ongoing"),
    )


def repeated_payloads(snapshots: DataFrame) -> DataFrame:
    """Find polls whose payload duplicates an earlier one from the same feed.

    Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    digests = snapshots.select(
        "snapshot_id",
        "feed",
        "landed_at",
        evaluate_once(sha2("payload", 256)).alias("digest"),
    )
    scan = OrderedScan(
        ["feed", "digest"], "snapshot_id", ["landed_at"], totals={"copy_no": each_row}
    )
    occurrences = scan.over(digests, like=snapshots)
    return occurrences.filter(col("copy_no") > 1).select(
        "snapshot_id",
        "feed",
        col("first.snapshot_id").alias("first_snapshot_id"),
        col("first.landed_at").alias("first_landed_at"),
        (col("copy_no") - 1).alias("repeat_no"),
    )


def detect_volume_drops(snapshots: DataFrame, lookback: int = 48) -> DataFrame:
    """Flag polls that are empty or below half the median size of the feed's previous ``lookback`` polls.

    Each feed's polls are numbered and split into blocks, and each block gets a copy of the polls
    just before it, so the rolling median never needs a whole feed in one task.
    """
    scan = OrderedScan(
        ["feed"], "snapshot_id", ["state_count"], totals={"poll_no": each_row}
    )
    numbered_polls = scan.over(count_states(snapshots), like=snapshots)
    block_size = max(_POLLS_PER_BLOCK, lookback)
    current_block = floor_to("poll_no", block_size)
    overlap_block = floor_to(col("poll_no") + lookback, block_size)
    lookback_window = (
        Window.partitionBy("feed", "block")
        .orderBy("poll_no")
        .rowsBetween(-lookback, -1)
    )
    state_count = col("state_count")
    baseline = col("baseline")
    return (
        numbered_polls.withColumn(
            "block", explode(array_distinct(array(current_block, overlap_block)))
        )
        .withColumn(
            "recent", sort_array(collect_list(state_count).over(lookback_window))
        )
        .filter(col("block") == current_block)
        .select(
            "snapshot_id",
            "feed",
            state_count,
            median_of_sorted("recent").alias("baseline"),
        )
        .withColumn(
            "is_degraded",
            (state_count == 0) | coalesce(state_count < baseline / 2, lit(False)),
        )
    )


def aggregate_feed_activity(snapshots: DataFrame) -> DataFrame:
    """Compute total and empty poll counts and the latest arrival times per feed. Supports streaming input."""
    return (
        count_states(snapshots)
        .groupBy("feed")
        .agg(
            count("*").alias("polls"),
            count_if("is_empty").alias("empty_polls"),
            F.max("landed_at").alias("last_landed_at"),
            F.max(when(~col("is_empty"), col("landed_at"))).alias("last_usable_at"),
        )
    )


def with_staleness(activity: DataFrame, as_of: datetime) -> DataFrame:
    """Flag the feeds from :func:`aggregate_feed_activity` that have stopped delivering reports.

    Staleness is evaluated at read time, because an inactive feed triggers no update that could set the flag.
    """
    return activity.withColumn("is_stale", is_stale("last_usable_at", as_of))
