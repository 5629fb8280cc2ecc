"""Process gold lines delivered to the loader in numbered batches that may overlap, repeat or arrive late.

Loads are upserts that overwrite a window rather than adding to it, so the last write wins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

from skyledger.functions.columns import evaluate_once
from skyledger.functions.numbers import nan_to_null
from skyledger.functions.times import parse_timestamp
from skyledger.operators.gold import has_window_key
from skyledger.operators.grouping import first_per_key
from skyledger.operators.sequences import OrderedScan, increment_on_change
from skyledger.schemas import FLOAT_MEASURES, LINE_ORDER, MEASURES, WINDOW_KEY


def replace_nan_with_null(windows: DataFrame) -> DataFrame:
    """Replace NaN measures with null, so SQL treats them as missing values."""
    return windows.withColumns({name: nan_to_null(name) for name in FLOAT_MEASURES})


def convert_lines(lines: DataFrame) -> DataFrame:
    """Convert delivered lines to the staging types and add a ``loadable`` flag. Duplicates are kept."""
    typed = replace_nan_with_null(lines).withColumn(
        "window_start", evaluate_once(parse_timestamp("window_start"))
    )
    return typed.withColumn("loadable", has_window_key())


def conform_lines(lines: DataFrame) -> DataFrame:
    """Apply :func:`convert_lines` and remove exact duplicates."""
    return convert_lines(lines).distinct()


def filter_loadable_lines(lines: DataFrame) -> DataFrame:
    """Convert lines and keep those with a parseable ``window_start`` and a non-null country."""
    return convert_lines(lines).filter("loadable").drop("loadable")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct lines that cannot be loaded, unconverted, with their rejection ``reason``."""
    reason = when(parse_timestamp("window_start").isNull(), "bad_window").when(
        col("origin_country").isNull(), "no_country"
    )
    return (
        lines.withColumn("reason", reason).filter(col("reason").isNotNull()).distinct()
    )


def get_latest_lines(loadable_lines: DataFrame) -> DataFrame:
    """Return the last line of the latest batch for each window and country."""
    return first_per_key(
        loadable_lines, WINDOW_KEY, [desc(name) for name in LINE_ORDER]
    )


def resolve_late_windows(lines: DataFrame) -> DataFrame:
    """Return the latest line per window key, with the drop in flights from the highest count delivered."""
    return (
        filter_loadable_lines(lines)
        .groupBy(*WINDOW_KEY)
        .agg(
            max_by(struct("batch_id", *MEASURES), struct(*LINE_ORDER)).alias("winner"),
            count_distinct("batch_id").alias("deliveries"),
            F.max("total_flights").alias("peak_flights"),
        )
        .select(*WINDOW_KEY, "winner.*", "deliveries", "peak_flights")
        .withColumn("flights_lost", col("peak_flights") - col("total_flights"))
    )


def build_window_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each window's measures, with ``valid_from`` and ``valid_to``."""
    versioned = OrderedScan(
        WINDOW_KEY,
        "batch_id",
        [*MEASURES, "produced_at"],
        ties=[desc("line_no")],
        totals={"version_no": increment_on_change(*MEASURES)},
    ).over(filter_loadable_lines(lines))
    is_superseded = increment_on_change(*MEASURES)(struct(*MEASURES), col("next")) == 1
    version_record = struct(
        "batch_id", *MEASURES, col("produced_at").alias("valid_from")
    )
    return (
        versioned.groupBy(
            *WINDOW_KEY, col("version_no").cast("int").alias("version_no")
        )
        .agg(
            min_by(version_record, "batch_id").alias("opening"),
            F.max(when(is_superseded, col("next.produced_at"))).alias("valid_to"),
        )
        .select(*WINDOW_KEY, "version_no", "opening.*", "valid_to")
    )


def reconcile(lines: DataFrame, staging: DataFrame) -> DataFrame:
    """Count gold-only, staging-only, matching and mismatched windows per day, with the net change in flights."""

    def nest_measures(windows: DataFrame, alias: str) -> DataFrame:
        return windows.select(*WINDOW_KEY, struct(*MEASURES).alias(alias))

    def get_flights(measures: Column) -> Column:
        return coalesce(measures["total_flights"], lit(0))

    gold, stored = col("gold"), col("stored")
    latest_gold = nest_measures(get_latest_lines(filter_loadable_lines(lines)), "gold")
    return (
        latest_gold.join(
            nest_measures(replace_nan_with_null(staging), "stored"),
            list(WINDOW_KEY),
            "full",
        )
        .groupBy(to_date("window_start").alias("flight_date"))
        .agg(
            count_if(stored.isNull()).alias("gold_only"),
            count_if(gold.isNull()).alias("staging_only"),
            count_if(gold == stored).alias("equal_keys"),
            count_if(gold != stored).alias("different_keys"),
            F.sum(
                when(gold.isNull(), 0).otherwise(
                    get_flights(gold) - get_flights(stored)
                )
            ).alias("flights_change"),
        )
    )


def count_merge_outcomes(lines: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Count the inserts, updates and rejections per batch that merging all lines in order would produce."""
    insert_counts = (
        filter_loadable_lines(lines)
        .groupBy(*WINDOW_KEY)
        .agg(F.min("batch_id").alias("batch_id"))
        .join(existing_keys, list(WINDOW_KEY), "left_anti")
        .groupBy("batch_id")
        .agg(count("*").alias("rows_inserted"))
    )
    batch_counts = (
        convert_lines(lines)
        .select(*LINE_ORDER, "loadable")
        .distinct()
        .groupBy("batch_id")
        .agg(
            count_if("loadable").alias("rows_merged"),
            count_if(~col("loadable")).alias("rows_rejected"),
        )
    )
    return (
        batch_counts.join(insert_counts, "batch_id", "left")
        .fillna(0, ["rows_inserted"])
        .withColumn("rows_updated", col("rows_merged") - col("rows_inserted"))
        .select(
            "batch_id", "rows_merged", "rows_inserted", "rows_updated", "rows_rejected"
        )
    )
