"""Exact order statistics for groups of any size, using only DataFrame functions and without sorting the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    expr,
    floor,
    inline,
    sort_array,
    struct,
    when,
)

from skyledger.operators.grouping import join_lookup
from skyledger.sources.scratch import SavedCopy

BINS = 256


def nth_smallest(df: DataFrame, bins: int = BINS) -> SavedCopy:
    """Return the ``n``-th smallest ``value`` of each ``group`` as ``low``. Duplicate values count separately.

    Values must be in [0, 1]. ``n`` must be constant within a group, and between 1 and the group's size.

    Each pass builds a histogram of ``bins`` equal-width bins over a group's remaining range, then narrows the
    range to the bin containing the target, until that bin has one distinct value. Map-side aggregation means
    only histograms are shuffled, regardless of group size, skew or ties. ``df`` is scanned once per pass:
    about five times for a group of ten billion rows.
    """
    bounds = SavedCopy(_narrow(df, floor(col("value") * bins)))
    value = col("value")
    low = col("low")
    high = col("high")
    bin_key = when(col("size") <= bins, value).otherwise(
        floor((value - low) / (high - low) * bins)
    )
    while not (unresolved := bounds.rows.filter(low < high)).isEmpty():
        remaining = join_lookup(
            df.select("group", "value"), unresolved, ["group"]
        ).filter(value.between(low, high))
        bounds = SavedCopy(
            bounds.rows.filter(low == high).union(_narrow(remaining, bin_key)),
            replaces=bounds,
        )
    return bounds


def _narrow(df: DataFrame, bin_key: Column) -> DataFrame:
    """Return each group's target bin: its ``low`` and ``high`` bounds, ``size``, and the target's rank ``n`` in it."""
    bin_stats = struct(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("size"),
    )
    binned = df.groupBy("group", "n", bin_key).agg(bin_stats.alias("bin"))
    histograms = binned.groupBy("group", "n").agg(
        sort_array(collect_list("bin")).alias("bins")
    )

    def advance_bin(acc: Column, next_bin: Column) -> Column:
        remaining_rank = acc["n"] - acc["size"]
        return when(
            remaining_rank > 0, next_bin.withField("n", remaining_rank)
        ).otherwise(acc)

    initial = expr("struct(0D AS low, 0D AS high, 0L AS size, CAST(n AS long) AS n)")
    return histograms.select(
        "group", inline(array(aggregate("bins", initial, advance_bin)))
    )
