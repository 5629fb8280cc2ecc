"""Partition documents into size-balanced shards, using a k-d tree over metadata to co-locate similar documents."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    floor,
    from_json,
    greatest,
    inline,
    isnan,
    least,
    lit,
    log1p,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    signum,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from skyledger.functions.columns import evaluate_once
from skyledger.llm.frames import with_row_number, uniform_hash, unique_column_name
from skyledger.sources.scratch import SavedCopy

TARGET_BYTES = 1 << 30

# Per-document overhead, added to the size of the text.
ROW_OVERHEAD_BYTES = 16

# A split may deviate from its median by this fraction of a shard, or by half a document.
_TOLERANCE = 0.002

# A document's key in each dimension is its coordinate followed by tie-breaker bits.
_COORDINATE_BITS = 20
_TEXT_BITS = 22
_ID_BITS = 20
_TIE_BITS = _TEXT_BITS + _ID_BITS

# Total histogram bins shared by the nodes of a tree level, and the minimum per node.
_BINS, _MIN_BINS = 8192, 16


@dataclass
class _MedianSearch:
    """Search state for the key with ``wanted`` cumulative bytes, currently bounded by ``low`` and ``high``."""

    wanted: float
    low: int
    high: int
    bytes_within: int
    bytes_below: int = 0

    def narrow(self, histogram: list[Row]) -> None:
        """Narrow the range to the bin containing the target byte offset."""
        for bin_stats in histogram:
            self.low, self.high, self.bytes_within = (
                bin_stats.low,
                bin_stats.high,
                bin_stats.bytes,
            )
            if self.bytes_below + bin_stats.bytes >= self.wanted:
                return
            self.bytes_below += bin_stats.bytes

    @property
    def cut(self) -> int:
        """The left child's inclusive upper bound. The remaining range goes to the side that balances better."""
        return (
            self.high
            if self.bytes_below + self.bytes_within / 2 <= self.wanted
            else self.low - 1
        )


class _KdTree:
    """A k-d tree whose leaves are shards numbered from 0. A split's id is the first shard of its right child."""

    def __init__(self, shards: int):
        self._shards = shards
        self._dimension = [0] * shards
        self._cut = [0] * shards
        self._depth = 0

    def node(self, keys: Column) -> Column:
        """Return the shard range [``first``, ``end``) of the deepest node built so far that contains ``keys``."""
        dimensions = _table(self._dimension, "int")
        thresholds = _table(self._cut, "long")

        def descend(node: Column, _: Column) -> Column:
            split = _split_id(node)
            goes_right = (keys[dimensions[split]] > thresholds[split]) | (
                split == node["first"]
            )
            return when(goes_right, node.withField("first", split)).otherwise(
                node.withField("end", split)
            )

        root = struct(lit(0).alias("first"), lit(self._shards).alias("end"))
        return aggregate(array_repeat(lit(0), self._depth), root, descend)

    def grow(self, points: DataFrame, num_dimensions: int, slack: float) -> None:
        """Split level by level until every leaf is one shard. ``points`` must have ``keys`` and ``size`` columns."""
        while 1 << self._depth < self._shards:
            assigned = points.select(
                "keys", "size", inline(array(self.node(col("keys"))))
            )
            assigned = assigned.filter("end - first > 1").withColumn(
                "split", _split_id(struct("first", "end"))
            )
            medians = self._choose_dimensions(assigned, num_dimensions)
            while unresolved := {
                split: m
                for split, m in medians.items()
                if m.low < m.high and m.bytes_within > slack
            }:
                self._narrow(assigned, unresolved)
            for split, median in medians.items():
                self._cut[split] = median.cut
            self._depth += 1

    def _choose_dimensions(
        self, assigned: DataFrame, num_dimensions: int
    ) -> dict[int, _MedianSearch]:
        """Choose each node's widest dimension to split on and initialise its median search."""
        keys = [col("keys")[dimension] for dimension in range(num_dimensions)]
        nodes = assigned.groupBy("split", "first", "end").agg(
            F.sum("size"), _extents(keys)
        )
        medians = {}
        for split, first, end, size, bounds in nodes.collect():
            widths = [(high >> _TIE_BITS) - (low >> _TIE_BITS) for low, high in bounds]
            self._dimension[split] = widest = widths.index(max(widths))
            medians[split] = _MedianSearch(
                size * (split - first) / (end - first), *bounds[widest], size
            )
        return medians

    def _narrow(self, assigned: DataFrame, medians: dict[int, _MedianSearch]) -> None:
        """Narrow all ``medians`` in one pass by summing bytes over equal-width bins of their ranges."""
        bins = max(_BINS // len(medians), _MIN_BINS)
        ranges = [None] * self._shards
        for split, median in medians.items():
            ranges[split] = [
                self._dimension[split],
                median.low,
                median.high,
                (median.high - median.low) // bins + 1,
            ]
        dimension, low, high, bin_width = (col("range")[index] for index in range(4))
        key = col("keys")[dimension.cast("int")]
        binned = (
            assigned.withColumn("range", _table(ranges, "array<long>")[col("split")])
            .filter(key.between(low, high))
            .groupBy("split", call_function("div", key - low, bin_width).alias("bin"))
            .agg(
                F.min(key).alias("low"),
                F.max(key).alias("high"),
                F.sum("size").alias("bytes"),
            )
        )
        for split, histogram in groupby(
            sorted(binned.collect()), lambda row: row.split
        ):
            medians[split].narrow(list(histogram))


def _split_id(node: Column) -> Column:
    return shiftright(node["first"] + node["end"], 1)


def _extents(values: list[Column]) -> Column:
    return array(*(array(F.min(value), F.max(value)) for value in values))


def _table(values: list, element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def document_bytes() -> Column:
    """Return the document size in bytes used to balance shards."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns. Slots give a deterministic pseudo-random order within a shard.

    The shard count is ``shards`` if given, and is otherwise derived from ``target_bytes``. Each tree node is
    split along the widest of the ``dimensions`` columns at the byte-weighted median, or at the corresponding
    quantile if it covers an odd number of shards. Numeric values are log-scaled. Other values are hashed,
    which co-locates equal values. Numeric nulls and NaNs sort first.

    Ties are broken by a hash of the text, then of the id, so even one huge source or group of duplicates
    is distributed evenly. Only rows equal in all of these are guaranteed to share a shard. A shard deviates from
    its share by at most about one document, and may be empty if there are too few documents. The tree is built
    from a narrow copy of the metadata, and only histograms are collected to the driver.

    A null text counts as zero bytes, and a text larger than a shard is not split. Duplicate rows get distinct slots.
    Other columns pass through, and empty input produces empty output.
    """
    if not dimensions or (shards is not None and shards < 1) or target_bytes < 1:
        raise ValueError(
            "sharding needs a dimension, and a positive number of shards or bytes"
        )
    point_col = unique_column_name(docs, "point")
    with_points = docs.withColumn(point_col, _document_point(docs, dimensions))
    point = col(point_col)
    values = [col(point_col)["values"][index] for index in range(len(dimensions))]

    points = SavedCopy(with_points.select(point_col)).rows
    total_bytes, bounds = points.agg(
        coalesce(F.sum(point["size"]), lit(0)), _extents(values)
    ).first()
    keys = array(
        *(_key(value, *extent, point["tie"]) for value, extent in zip(values, bounds))
    )
    shards = shards or max(math.ceil(total_bytes / target_bytes), 1)
    tree = _KdTree(shards)
    weighted_points = points.select(keys.alias("keys"), point["size"].alias("size"))
    tree.grow(weighted_points, len(dimensions), slack=_TOLERANCE * total_bytes / shards)

    def with_shard(df: DataFrame) -> DataFrame:
        return df.withColumn("shard", evaluate_once(keys)).withColumn(
            "shard", tree.node(col("shard"))["first"]
        )

    sort_key = uniform_hash(point["tie"])
    tie_breakers = [asc_nulls_last("doc_id"), point]
    return with_row_number(
        with_shard(with_points),
        "slot",
        col("shard"),
        sort_key,
        tie_breakers,
        like=with_shard(points),
    ).drop(point_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new folder, as one Parquet file per shard in slot order."""
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _document_point(docs: DataFrame, dimensions: Sequence[str]) -> Column:
    """Build a struct of a document's dimension ``values`` (finite or null), ``size`` and ``tie`` breaker."""

    def encode_dimension(name: str) -> Column:
        if not isinstance(docs.select(name).schema[0].dataType, NumericType):
            return uniform_hash(name)
        number = col(name).cast("double")
        clamped = greatest(least(number, lit(1e150)), lit(-1e150))
        return when(
            number.isNotNull() & ~isnan(number), signum(clamped) * log1p(F.abs(clamped))
        )

    text_bits = shiftrightunsigned(xxhash64("text"), 64 - _TEXT_BITS)
    tie_breaker = shiftleft(text_bits, _ID_BITS) + shiftrightunsigned(
        xxhash64("doc_id"), 64 - _ID_BITS
    )
    return struct(
        array(*map(encode_dimension, dimensions)).alias("values"),
        document_bytes().alias("size"),
        tie_breaker.alias("tie"),
    )


def _key(
    value: Column, low: float | None, high: float | None, tie_breaker: Column
) -> Column:
    """Min-max scale ``value`` to a one-based integer coordinate (0 if null) and append the ``tie_breaker`` bits."""
    scale = ((1 << _COORDINATE_BITS) - 2) / (high - low) if low != high else 0.0
    coordinate = coalesce(floor((value - (low or 0.0)) * scale) + 1, lit(0))
    return shiftleft(coordinate, _TIE_BITS) + tie_breaker
