"""DataFrame helpers shared by the corpus operators. All of them preserve the caller's existing columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnull,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from skyledger.functions.columns import ColumnOrName
from skyledger.operators.grouping import shuffle_partitions


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name derived from ``base_name`` that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def document_key() -> Column:
    """Build a key that distinguishes documents even with duplicate or null ids. Keys sort by id, nulls last."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def uniform_hash(*cols: ColumnOrName) -> Column:
    """Hash ``cols`` to a pseudorandom number strictly between 0 and 1 that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / float(2**52)


def with_lookup_column(
    df: DataFrame, key: Column, lookup: DataFrame, name: str
) -> DataFrame:
    """Left join ``lookup`` on ``key`` and add its value as column ``name``, which is null for unmatched rows.

    ``lookup`` has two columns: a unique key and a value. If it is materialized, Spark knows its size and
    broadcasts a small lookup table to avoid shuffling ``df``. Otherwise both sides are shuffled.
    """
    left_key, right_key, value_col = (
        unique_column_name(df, base) for base in ("row_key", "note_key", "note")
    )
    joined = df.withColumn(left_key, key).join(
        lookup.toDF(right_key, value_col), col(left_key) == col(right_key), "left"
    )
    return joined.withColumn(name, col(value_col)).drop(left_key, right_key, value_col)


def with_row_number(
    df: DataFrame,
    name: str,
    group: Column,
    position: Column,
    tiebreakers: Sequence[Column],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based row number ``name`` within each ``group``, ordered by ``position``, then ``tiebreakers``.

    Positions should be uniformly distributed between 0 and 1. Each group is split into position buckets, which
    are counted first and then numbered by separate tasks, so groups can be arbitrarily large. If ``df`` is
    expensive to compute, pass ``like``, a narrow DataFrame with the same groups and positions, to count instead.
    """
    position_col, bucket_col, offset_col = (
        unique_column_name(df, base) for base in ("place", "stripe", "before")
    )
    bucket = struct(
        group.alias("group"), floor(position * shuffle_partitions(df)).alias("no")
    )
    bucket_counts = (
        (df if like is None else like).groupBy(bucket.alias(bucket_col)).count()
    )
    running_total = F.sum("count").over(
        Window.partitionBy(f"{bucket_col}.group").orderBy(f"{bucket_col}.no")
    )
    offsets = bucket_counts.select(
        bucket_col, (running_total - col("count")).alias(offset_col)
    )
    bucketed = df.withColumns({position_col: position, bucket_col: bucket}).join(
        offsets, bucket_col
    )
    index_in_bucket = (
        row_number().over(
            Window.partitionBy(bucket_col).orderBy(position_col, *tiebreakers)
        )
        - 1
    )
    return bucketed.withColumn(name, col(offset_col) + index_in_bucket).drop(
        position_col, bucket_col, offset_col
    )
