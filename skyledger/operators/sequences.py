"""Skew-aware lag, lead and running totals per key.

Non-skewed keys use a regular window. That would sort all rows of a hot key in one task, so hot
keys are detected first and range-partitioned into chunks by the order column. Windows then run
within each chunk, and one summary row per chunk propagates adjacent rows and totals across chunk
boundaries. Both paths produce the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from skyledger.functions.columns import ColumnOrName, as_column
from skyledger.operators.grouping import (
    find_hot_keys,
    first_per_key,
    shuffle_partitions,
)

Increment = Callable[[Column, Column], Column]
"""Computes a running total's increment from the previous row (null for a key's first row) and the current row."""

Condition = Callable[[Column], Column]
"""A predicate on a single row."""


def each_row(previous: Column, row: Column) -> Column:
    """Increment by 1 for every row, producing a 1-based row number per key."""
    return lit(1)


def increment_on_change(*columns: str) -> Increment:
    """Return an increment function that assigns 1-based IDs to runs of rows with equal ``columns``."""

    def increment(previous: Column, row: Column) -> Column:
        previous_values, current_values = (
            struct(*(record[name].alias(name) for name in columns))
            for record in (previous, row)
        )
        return (previous.isNull() | (previous_values != current_values)).cast("int")

    return increment


@dataclass(frozen=True)
class OrderedScan:
    """A window computation partitioned by ``key`` and sorted by ``order``, a non-null numeric column.

    The result contains the key, the order column and ``columns``, excludes null keys, and adds:

    - ``previous``, ``next`` and ``first``: the adjacent rows and the key's first row, as structs of
      the order column and ``columns``;
    - one column per entry in ``totals``: the running sum of its increments, including the current row;
    - one column per entry in ``latest``: the most recent preceding row that matches its predicate.

    If order values can repeat within a key, set ``ties`` to deduplicate them: duplicates are sorted
    by these tiebreakers and only the first is kept.
    """

    key: Sequence[str]
    order: str
    columns: Sequence[str] = ()
    ties: Sequence[ColumnOrName] = ()
    totals: Mapping[str, Increment] = field(default_factory=dict)
    latest: Mapping[str, Condition] = field(default_factory=dict)

    def over(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Apply the scan to ``df``, first counting rows per key to detect hot keys.

        If ``df`` is expensive to compute, pass its upstream DataFrame as ``like`` to count keys there
        instead. It must contain the order column and at least part of the key. This affects only
        load balancing, not the result.
        """
        like = df if like is None else like
        is_hot = find_hot_keys(
            like, [name for name in self.key if name in like.columns]
        )
        if is_hot is None:
            return self._over_whole_keys(df)
        num_chunks = 2 * shuffle_partitions(df)
        boundaries = like.filter(is_hot).approxQuantile(
            self.order, [i / num_chunks for i in range(num_chunks)], 0.25 / num_chunks
        )
        splits = [float("-inf"), *sorted({0.0, *boundaries}), float("inf")]
        chunked = Bucketizer(
            splits=splits, inputCol=self.order, outputCol="_range"
        ).transform(df.filter(is_hot))
        return self._over_whole_keys(df.filter(~is_hot)).unionByName(
            self.over_chunks(chunked, "_range")
        )

    def over_chunks(self, df: DataFrame, chunk: ColumnOrName) -> DataFrame:
        """Apply the scan with every key split by ``chunk``, which must be non-decreasing in the order column."""
        row, previous = col("_row"), col("previous")
        chunk_window = Window.partitionBy(*self.key, "_chunk").orderBy("_order")
        increments = {
            name: when(previous.isNotNull(), increment(previous, row))
            for name, increment in self.totals.items()
        }
        latest_matches = {
            name: F.max(when(predicate(row), row))
            for name, predicate in self.latest.items()
        }

        df = self._with_key(df)
        if self.ties:
            df = first_per_key(df, [*self.key, self.order], self.ties)
        # Pack each row into one struct so the windows and the summaries reuse a single shuffle.
        with_neighbours = (
            df.select(
                *self.key,
                coalesce(as_column(chunk).cast("long"), lit(0)).alias("_chunk"),
                self._packed(),
            )
            .repartition(*self.key, "_chunk")
            .withColumn("_order", row[self.order])
            .withColumns(
                {
                    "previous": lag(row).over(chunk_window),
                    "next": lead(row).over(chunk_window),
                }
            )
        )
        summaries = with_neighbours.groupBy(*self.key, "_chunk").agg(
            F.min(row).alias("_first"),
            F.max(row).alias("_last"),
            *(
                _sum_increments(increment).alias(name)
                for name, increment in increments.items()
            ),
            *(
                latest_match.alias(name)
                for name, latest_match in latest_matches.items()
            ),
        )
        chunk_results = with_neighbours.select(
            "*",
            *(
                _sum_increments(increment)
                .over(_cumulative_frame(chunk_window))
                .alias(name)
                for name, increment in increments.items()
            ),
            *(
                latest_match.over(_preceding_frame(chunk_window)).alias(name)
                for name, latest_match in latest_matches.items()
            ),
        )
        # The rows are already partitioned and sorted, so a sort-merge join shuffles only the summaries.
        return chunk_results.join(
            self._carried(summaries).hint("merge"), [*self.key, "_chunk"]
        ).select(
            *self.key,
            "_row.*",
            coalesce("previous", "_carried_previous").alias("previous"),
            coalesce("next", "_carried_next").alias("next"),
            col("_carried_first").alias("first"),
            *(
                (col(f"_carried_{name}") + col(name)).alias(name)
                for name in self.totals
            ),
            *(coalesce(name, f"_carried_{name}").alias(name) for name in self.latest),
        )

    def _over_whole_keys(self, df: DataFrame) -> DataFrame:
        row, previous = col("_row"), col("previous")
        key_window = Window.partitionBy(*self.key).orderBy(self.order)
        df = self._with_key(df)
        if self.ties:
            is_duplicate = lag(self.order).over(
                key_window.orderBy(self.order, *self.ties)
            ) == col(self.order)
            df = df.withColumn("_is_repeat", is_duplicate).filter(
                "_is_repeat IS NOT TRUE"
            )
        with_neighbours = df.select(
            *self.key, self.order, *self.columns, self._packed()
        ).select(
            "*",
            lag(row).over(key_window).alias("previous"),
            lead(row).over(key_window).alias("next"),
            first(row).over(_cumulative_frame(key_window)).alias("first"),
            *(
                last(when(predicate(row), row), ignorenulls=True)
                .over(_preceding_frame(key_window))
                .alias(name)
                for name, predicate in self.latest.items()
            ),
        )
        totals = (
            _sum_increments(increment(previous, row))
            .over(_cumulative_frame(key_window))
            .alias(name)
            for name, increment in self.totals.items()
        )
        return with_neighbours.select("*", *totals).drop("_row")

    def _carried(self, summaries: DataFrame) -> DataFrame:
        """Compute each chunk's boundary rows, running total offsets and latest matches from its key's summaries."""
        summary_window = Window.partitionBy(*self.key).orderBy("_chunk")

        def total_at_first_row(name: str, increment: Increment) -> Column:
            boundary_increment = coalesce(
                increment(col("_carried_previous"), col("_first")), lit(0)
            )
            return F.sum(col(f"_before_{name}") + boundary_increment).over(
                _cumulative_frame(summary_window)
            )

        return summaries.select(
            "*",
            lag("_last").over(summary_window).alias("_carried_previous"),
            *(
                lag(name, default=0).over(summary_window).alias(f"_before_{name}")
                for name in self.totals
            ),
        ).select(
            *self.key,
            "_chunk",
            "_carried_previous",
            lead("_first").over(summary_window).alias("_carried_next"),
            first("_first")
            .over(_cumulative_frame(summary_window))
            .alias("_carried_first"),
            *(
                total_at_first_row(name, increment).alias(f"_carried_{name}")
                for name, increment in self.totals.items()
            ),
            *(
                F.max(name)
                .over(_preceding_frame(summary_window))
                .alias(f"_carried_{name}")
                for name in self.latest
            ),
        )

    def _with_key(self, df: DataFrame) -> DataFrame:
        return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in self.key))

    def _packed(self) -> Column:
        """Pack a row into a struct that sorts by the order column."""
        return struct(self.order, *self.columns).alias("_row")


def _sum_increments(increment: Column) -> Column:
    return F.sum(coalesce(increment, lit(0)))


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
