"""Iterative graph algorithms on edge DataFrames with ``src`` and ``dst`` columns.

Each algorithm runs until convergence, with no iteration limit. The state is checkpointed to shared
storage after each pass, which truncates the plan and limits the cost of a lost executor to one pass.
"""

from collections.abc import Callable
from itertools import count, pairwise

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    try_divide,
    when,
)

from skyledger.operators.grouping import Transform, join_lookup
from skyledger.sources.scratch import SavedCopy

# Extrapolation may not converge, so after this many passes fall back to plain iteration, which always does.
_MAX_EXTRAPOLATIONS = 6

# A node's PageRank mass over the most recent steps, newest first.
_MASS_COLUMNS = [f"mass_{lag}" for lag in range(7)]


def iterate_until_converged(
    initial_state: DataFrame,
    step: Transform,
    has_converged: Callable[[DataFrame], bool],
    steps_per_pass: int = 1,
    guess_limit: Transform | None = None,
) -> DataFrame:
    """Apply ``step`` until ``has_converged``, checkpointing and testing the state every ``steps_per_pass`` steps.

    If given, ``guess_limit`` extrapolates the converged state, and the next pass starts from that estimate.
    """
    state, checkpoint = initial_state, None
    for pass_index in count():
        for _ in range(steps_per_pass):
            state = step(state)
        checkpoint = SavedCopy(state, replaces=checkpoint)
        if has_converged(checkpoint.rows):
            return checkpoint.rows
        state = (
            guess_limit(checkpoint.rows)
            if guess_limit and pass_index < _MAX_EXTRAPOLATIONS
            else checkpoint.rows
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with ``component``, the minimum node of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Even a long chain needs only about log2(length) passes. ``edges``
    is read more than once, so checkpoint it first if it is expensive to compute.
    """
    high, low = col("high"), col("low")

    def canonicalize_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        return df.select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        ).filter(high != low)

    def get_min_neighbours(state: DataFrame, node_col: str) -> DataFrame:
        return state.groupBy(high.alias(node_col)).agg(F.min(low).alias("lowest"))

    def step(state: DataFrame) -> DataFrame:
        large_star = join_lookup(
            state, get_min_neighbours(state, "low"), ["low"], "left"
        ).select(high, coalesce("lowest", low).alias("low"))
        small_star = join_lookup(
            large_star, get_min_neighbours(large_star, "high"), ["high"]
        ).select(explode(array(high, low)).alias("node"), "lowest")
        return canonicalize_edges(small_star, "node", "lowest").distinct()

    def is_star_forest(state: DataFrame) -> bool:
        endpoints = state.select(posexplode(array(low, high)).alias("is_leaf", "node"))
        node_stats = endpoints.groupBy("node").agg(
            F.max("is_leaf").alias("is_leaf"), F.count("*").alias("links")
        )
        return node_stats.filter("is_leaf = 1 AND links > 1").isEmpty()

    star_edges = iterate_until_converged(
        canonicalize_edges(edges, "src", "dst"), step, is_star_forest
    )
    return star_edges.select(
        explode(array(high, low)).alias("node"), low.alias("component")
    ).distinct()


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Add a self-loop with null edge attributes to every node, and checkpoint the result.

    The self-loop carries a node's own value into the next step. Each step therefore reads the state
    only once, and the query plan grows linearly with the number of steps rather than exponentially.
    """
    nodes = edges.select(explode(array("src", "dst")).alias("src")).distinct()
    self_loops = nodes.withColumns({"dst": col("src"), "is_loop": lit(True)})
    return SavedCopy(
        edges.withColumn("is_loop", lit(False)).unionByName(
            self_loops, allowMissingColumns=True
        )
    ).rows


def _get_self_loop_nodes(edges: DataFrame) -> DataFrame:
    return edges.filter("is_loop").select(col("src").alias("node"))


def _propagate_state(state: DataFrame, edges: DataFrame) -> GroupedData:
    """Join each node's state to its outgoing edges and group by destination node.

    The state is already partitioned by node, and all steps in a pass reuse one shuffle of the edges.
    """
    src_state = state.withColumnRenamed("node", "src").hint("shuffle_hash")
    return edges.join(src_state, "src").groupBy(col("dst").alias("node"))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-5
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with a positive ``weight``.

    Iterates ``mass = 1 + damping * inflow``. Normalized to sum to 1, this converges to the PageRank in
    which dangling nodes teleport uniformly. If the last step changed every mass by between ``min_delta``
    and ``max_delta``, each is within a factor ``1 - max_delta`` to ``1 - min_delta`` of its limit; this is
    used to bound the relative error of every score by ``tolerance``.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transition_weight = (damping * col("weight") / col("outflow")).alias("share")
    edges_with_loops = _with_self_loops(
        join_lookup(edges, out_weights, ["src"]).select("src", "dst", transition_weight)
    )
    mass, previous_mass = map(col, _MASS_COLUMNS[:2])
    lagged_masses = (
        F.max(when(col("is_loop"), col(newer))).alias(older)
        for newer, older in pairwise(_MASS_COLUMNS)
    )
    agg_exprs = [
        (1 + coalesce(F.sum(mass * col("share")), lit(0.0))).alias(_MASS_COLUMNS[0]),
        *lagged_masses,
    ]

    def step(state: DataFrame) -> DataFrame:
        return _propagate_state(state, edges_with_loops).agg(*agg_exprs)

    def has_converged(state: DataFrame) -> bool:
        min_delta, max_delta = state.agg(
            F.min(mass - previous_mass), F.max(mass - previous_mass)
        ).first()
        return max_delta is None or max_delta - min_delta <= tolerance * (1 - max_delta)

    initial_state = _get_self_loop_nodes(edges_with_loops).withColumns(
        dict.fromkeys(_MASS_COLUMNS, lit(1 / (1 - damping)))
    )
    masses = iterate_until_converged(
        initial_state,
        step,
        has_converged,
        steps_per_pass=8,
        guess_limit=_extrapolate_masses,
    )
    return masses.select(
        "node", (mass / masses.agg(F.sum(mass)).scalar()).alias("score")
    )


def _extrapolate_masses(state: DataFrame) -> DataFrame:
    """Estimate the converged masses by reduced rank extrapolation, which halves the number of steps.

    Recent masses are weighted to minimize their combined delta, using the deltas' 6 x 6 Gram matrix.
    """
    deltas = [f"({newer} - {older})" for newer, older in pairwise(_MASS_COLUMNS)]
    inner_products = state.selectExpr(
        *(f"sum({left} * {right})" for left in deltas for right in deltas)
    ).first()
    weights, *_ = np.linalg.lstsq(
        np.reshape(tuple(inner_products), (len(deltas), -1)), np.ones(len(deltas))
    )
    weighted_sum = sum(
        col(name) * float(weight) for name, weight in zip(_MASS_COLUMNS, weights)
    )
    return state.withColumn(
        _MASS_COLUMNS[0],
        coalesce(try_divide(weighted_sum, lit(float(weights.sum()))), _MASS_COLUMNS[0]),
    )


def shortest_paths(edges: DataFrame, source_nodes: DataFrame) -> DataFrame:
    """Compute each ``node``'s shortest distance from any of ``source_nodes``, or null if it is unreachable.

    Every column of ``edges`` other than ``src`` and ``dst`` is a non-negative edge weight and is
    minimized independently (Bellman-Ford).
    """
    weight_fields = [
        field for field in edges.schema if field.name not in ("src", "dst")
    ]
    weight_cols = [field.name for field in weight_fields]
    edges_with_loops = _with_self_loops(
        edges.withColumnsRenamed({name: f"edge_{name}" for name in weight_cols})
    )

    def step(state: DataFrame) -> DataFrame:
        return _propagate_state(state, edges_with_loops).agg(
            *(
                F.min(col(name) + coalesce(f"edge_{name}", lit(0))).alias(name)
                for name in weight_cols
            ),
            *(
                F.min(when(col("is_loop"), col(name))).alias(f"before_{name}")
                for name in weight_cols
            ),
        )

    def has_converged(state: DataFrame) -> bool:
        return state.filter(
            " OR ".join(
                f"{name} IS DISTINCT FROM before_{name}" for name in weight_cols
            )
        ).isEmpty()

    initial_state = source_nodes.select(
        "node",
        *(lit(0).cast(field.dataType).alias(field.name) for field in weight_fields),
    )
    distances = iterate_until_converged(
        initial_state, step, has_converged, steps_per_pass=6
    )
    return _get_self_loop_nodes(edges_with_loops).join(
        distances.select("node", *weight_cols), "node", "left"
    )
