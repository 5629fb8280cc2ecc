"""Local and distributed union-find."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    posexplode,
)

from skyledger.llm.batches import rebatch_by_key
from skyledger.operators.grouping import join_lookup
from skyledger.sources.scratch import SavedCopy

EDGE_SCHEMA = "node long, parent long"


class DisjointSet:
    """Vectorised union-find over ``nodes``, which are addressed by array index and may contain duplicates."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._element = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self._nodes))

    def find(self, indices: np.ndarray) -> np.ndarray:
        """Return the set id of the node at each index."""
        return self._root[self._element[indices]]

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair by attaching the higher root to the lower, then compress all paths."""
        while (is_disjoint := self.find(left) != self.find(right)).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            roots = self.find(left), self.find(right)
            np.minimum.at(self._root, np.maximum(*roots), np.minimum(*roots))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root ``node`` to its ``parent``, the lowest node in its set."""
        parents = self._nodes[self._root]
        is_child = parents != self._nodes
        return pa.record_batch(
            {"node": self._nodes[is_child], "parent": parents[is_child]}
        )


def find_connected_components(edges: DataFrame) -> SavedCopy:
    """Reduce ``edges`` from a ``node`` to a lower ``parent`` to one edge per node, pointing to its component's root.

    Each iteration applies pointer jumping, then merges the edges of each partition with a :class:`DisjointSet`.
    Edges are partitioned by child node, so a component of any size stays distributed across tasks, and a chain
    converges in about log2(length) iterations. The root is the component's lowest node and has no outgoing edge.
    """
    checkpoint = SavedCopy(_merge_components_by_partition(edges))
    while not _is_flat(checkpoint.rows):
        checkpoint = SavedCopy(
            _merge_components_by_partition(_link_to_grandparents(checkpoint.rows)),
            replaces=checkpoint,
        )
    return checkpoint


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``: its parent from :func:`find_connected_components`, or the node itself."""
    joined = join_lookup(df, components, ["node"], "left")
    return joined.withColumn("component", coalesce("parent", "node")).drop("parent")


def _link_to_grandparents(edges: DataFrame) -> DataFrame:
    grandparents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    joined = join_lookup(edges, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _merge_components_by_partition(edges: DataFrame) -> DataFrame:
    parents = (
        edges.groupBy("node")
        .agg(collect_set("parent").alias("parents"))
        .sortWithinPartitions("node")
    )
    return parents.select("node", explode("parents").alias("parent")).mapInArrow(
        _run_local_union_find, EDGE_SCHEMA
    )


def _run_local_union_find(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node"):
        disjoint_set = DisjointSet(
            np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
        )
        child_indices = np.arange(len(edges))
        disjoint_set.union(child_indices, child_indices + len(edges))
        yield disjoint_set.links()


def _is_flat(edges: DataFrame) -> bool:
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return node_stats.filter("is_child = 1 AND links > 1").isEmpty()
