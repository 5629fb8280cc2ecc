"""Skew-tolerant grouping, deduplication and joins, for data where one key may hold a large share of the rows."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from skyledger.functions.columns import ColumnOrName

Transform = Callable[[DataFrame], DataFrame]

# A key is hot if its row count exceeds both this minimum and the average shuffle partition size.
MIN_HOT_KEY_ROWS = 20_000

# Session config key that overrides the rule above with a fixed row count threshold.
HOT_KEY_SETTING = "spark.skyledger.hotKeyRows"


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Return a predicate matching the non-null keys that are too large for one task, or None if there are none.

    Scans the key columns once. The number of hot keys is capped at the number of shuffle partitions,
    since no more than that can be larger than an average partition.
    """
    df, num_partitions, key_hash = (
        df.dropna(subset=key_cols),
        shuffle_partitions(df),
        xxhash64(*key_cols),
    )
    threshold_override = df.sparkSession.conf.get(HOT_KEY_SETTING, None)
    candidates = (
        df.groupBy(key_hash)
        .count()
        .filter(col("count") > int(threshold_override or MIN_HOT_KEY_ROWS))
    )
    key_counts = dict(candidates.orderBy(desc("count")).take(num_partitions))
    avg_partition_rows = (
        df.count() / num_partitions if key_counts and not threshold_override else 0
    )
    hot_hashes = [
        hash_value
        for hash_value, row_count in key_counts.items()
        if row_count > avg_partition_rows
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def transform_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    transform: Transform,
    if_hot: Transform | None = None,
) -> DataFrame:
    """Apply ``transform`` to the rows with a non-null key. Each of its steps must group by at least ``key_cols``.

    Non-hot keys are repartitioned once, so no step needs a further shuffle. Hot keys skip that
    repartition: each step partially aggregates them and shuffles by its own, finer grouping key.
    If ``transform`` cannot do that, pass ``if_hot`` to replace it for the hot keys.
    """
    df = df.dropna(subset=key_cols)
    is_hot = find_hot_keys(df, key_cols)
    if is_hot is None:
        return transform(df.repartition(*key_cols))
    return transform(df.filter(~is_hot).repartition(*key_cols)).unionByName(
        (if_hot or transform)(df.filter(is_hot))
    )


def salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key_cols: Sequence[str],
    salt_by: ColumnOrName,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt`` to both sides of a join on ``key_cols``, as an extra join key that leaves the result unchanged.

    Hot-key rows in ``skewed_df`` are spread over one salt per shuffle partition by hashing ``salt_by``, and
    the matching rows in ``other_df`` are replicated for each salt. All other keys get salt 0.
    """
    is_hot = find_hot_keys(skewed_df, key_cols)
    if is_hot is None:
        return skewed_df.withColumn("salt", lit(0)), other_df.withColumn("salt", lit(0))
    num_salts = when(is_hot, shuffle_partitions(skewed_df)).otherwise(1)
    return (
        skewed_df.withColumn("salt", pmod(F.hash(salt_by), num_salts)),
        other_df.withColumn("salt", explode(sequence(lit(0), num_salts - 1))),
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``. Null is treated as a regular key.

    Spark plans this filter as a partial ``WindowGroupLimit`` below the shuffle: each task emits at
    most one row per key, so a hot key cannot cause partition skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def join_lookup(
    df: DataFrame, lookup: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has one row per key, using null-safe equality.

    Spark broadcasts the lookup if it is small at runtime, and otherwise splits skewed partitions.
    Splitting requires both sides to come directly from a shuffle. A lookup just aggregated by ``key_cols``
    would normally skip that shuffle, but the null-safe comparison hashes differently and forces one.
    """
    renamed_lookup = lookup.withColumnsRenamed(
        {name: f"_lookup_{name}" for name in key_cols}
    )
    join_condition = reduce(
        operator.and_,
        (col(name).eqNullSafe(col(f"_lookup_{name}")) for name in key_cols),
    )
    return df.join(renamed_lookup, join_condition, how).drop(
        *(f"_lookup_{name}" for name in key_cols)
    )
