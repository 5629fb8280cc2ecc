"""Cluster bucketed candidates into connected components without materializing the candidate pairs."""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.batches import slice_by_size, rebatch_by_key
from skyledger.llm.union_find import (
    EDGE_SCHEMA,
    DisjointSet,
    find_connected_components,
    with_component,
)
from skyledger.operators.grouping import join_lookup, shuffle_partitions
from skyledger.sources.scratch import SavedCopy

# Takes two arrays of row indices and returns whether each pair of rows matches.
PairTest = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Builds a PairTest for a table of bucket members.
Verifier = Callable[[pa.Table], PairTest]

BLOCK_ROWS = 256

_MAX_BATCH_LOAD = 4096


def cluster_bucket_members(
    members_df: DataFrame, verifier: Verifier, block_rows: int = BLOCK_ROWS
) -> SavedCopy:
    """Cluster nodes that share a bucket and pass ``verifier``, returning the output of ``find_connected_components``.

    ``members_df`` has ``bucket``, ``node``, ``load`` (the member's memory footprint, in row equivalents)
    and any columns the verifier reads. A bucket whose load exceeds ``block_rows`` is split into blocks, which
    are first clustered independently. This merges most of a large near-duplicate cluster in linear time. Only
    members outside their bucket's largest component are then compared with the other blocks. The components
    are identical to those from an all-pairs comparison within every bucket.
    """
    sizes_df = members_df.groupBy("bucket").agg(
        F.count("*").alias("members"), F.sum("load").alias("bucket_load")
    )
    with SavedCopy(
        _join_bucket_summaries(
            members_df, sizes_df.filter("members > 1").drop("members")
        )
    ) as candidates_df:
        tile = xxhash64("bucket", _block_id(ceil(col("bucket_load") / block_rows)))
        blocks_df = candidates_df.withColumns(
            {"tile": tile, "side": col("node"), "component": col("node")}
        )
        block_components = find_connected_components(
            _find_spanning_edges(blocks_df, verifier)
        )
        oversized_df = candidates_df.filter(col("bucket_load") > block_rows)
        if oversized_df.isEmpty():
            return block_components
        with block_components as edges_df, SavedCopy(
            with_component(oversized_df, edges_df)
        ) as labelled_df:
            return find_connected_components(
                edges_df.unionByName(
                    _find_spanning_edges(
                        _assign_candidate_tiles(labelled_df, block_rows), verifier
                    )
                )
            )


def _join_bucket_summaries(members_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Join each member to its bucket summary, forcing a sort-merge join.

    A node belongs to many buckets, but Spark estimates the size of exploded or highly compressed rows as if
    it belonged to one. Without the hint, it would broadcast millions of rows.
    """
    return join_lookup(members_df, summaries_df.hint("merge"), ["bucket"])


def _block_id(blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "node"), blocks)


def _assign_candidate_tiles(members_df: DataFrame, block_rows: int) -> DataFrame:
    """Assign members to one tile per pair of blocks, skipping pairs within the bucket's main (largest) component."""
    component_loads_df = members_df.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    main_components_df = component_loads_df.groupBy("bucket").agg(
        F.max(struct("load", "component")).alias("main")
    )
    is_main = col("component") == col("main.component")
    num_main_blocks = ceil(col("main.load") / block_rows)
    num_other_blocks = ceil((col("bucket_load") - col("main.load")) / block_rows)
    block = col("block")
    paired_block = col("partner")
    paired_blocks = sequence(
        lit(0), num_other_blocks + when(is_main, 0).otherwise(num_main_blocks) - 1
    )
    return (
        _join_bucket_summaries(members_df, main_components_df)
        .filter(num_other_blocks > 0)
        .withColumn(
            "block",
            when(is_main, num_other_blocks + _block_id(num_main_blocks)).otherwise(
                _block_id(num_other_blocks)
            ),
        )
        .withColumn("partner", explode(paired_blocks))
        .withColumn(
            "tile",
            xxhash64(
                "bucket", least(block, paired_block), greatest(block, paired_block)
            ),
        )
        .withColumn("side", when(block == paired_block, col("node")).otherwise(block))
        .drop("main", "block", "partner")
    )


def _find_spanning_edges(tiles_df: DataFrame, verifier: Verifier) -> DataFrame:
    """Compare rows with the same ``tile`` and a different ``side``, emitting at most one edge per row."""

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_size(batch["load"].to_numpy(), _MAX_BATCH_LOAD)
        )
        for table in rebatch_by_key(chunks, "tile"):
            yield _find_tile_edges(table, verifier(table))

    # An explicit partition count stops AQE from coalescing these small but compute-heavy partitions.
    partitioned_df = tiles_df.drop("bucket", "bucket_load").repartition(
        shuffle_partitions(tiles_df), "tile"
    )
    return partitioned_df.sortWithinPartitions("tile").mapInArrow(
        find_partition_edges, EDGE_SCHEMA
    )


def _find_tile_edges(table: pa.Table, is_match: PairTest) -> pa.RecordBatch:
    """Compare row pairs at increasing offsets, vectorized across tiles. Skip pairs already in the same component."""
    tile = table["tile"].to_numpy()
    side = table["side"].to_numpy()
    tile_end = np.searchsorted(tile, tile, side="right")
    components = DisjointSet(table["component"].to_numpy())
    indices = np.arange(len(table))
    for offset in count(1):
        indices = indices[indices + offset < tile_end[indices]]
        if not len(indices):
            return components.links()
        candidates = indices[
            (side[indices] != side[indices + offset])
            & (components.find(indices) != components.find(indices + offset))
        ]
        matches = candidates[is_match(candidates, candidates + offset)]
        components.union(matches, matches + offset)
