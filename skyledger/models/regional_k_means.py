"""k-means for thousands of centres, where comparing every row with every centre in every iteration is too slow.

Centres are initialized with k-means||. Each sweep assigns every point to its globally nearest centre and shuffles
it to that centre's region, a group of neighbouring centres on which one task runs Lloyd's algorithm to convergence.
Regions are rebuilt for each sweep around the unconverged centres; all other centres get a single update from
partial sums. As in standard k-means, the fit stops when a full sweep moves no centre by more than the tolerance.
"""

import logging
import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, log, shiftrightunsigned, xxhash64

from skyledger.operators.grouping import shuffle_partitions
from skyledger.sources.scratch import SavedCopy

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

# A region is split in two if its centres had more points than this in the previous sweep.
REGION_ROWS = 200_000

# The region size limit ramps up over the first sweeps, when nearly all centres need many iterations.
_WARMUP_SWEEPS = 4

_NEIGHBOURS = 128
_PIVOTS = 128
_RING_CENTRES = 192
_SUMMED_CENTRES = 256
_POINT_BATCH_SIZE = 60_000
_DISTANCE_BATCH_SIZE = 1 << 16
_MEANS_SCHEMA = "cluster long, weight long, point binary"


class CentreIndex:
    """An exact nearest-neighbour index that searches centres in concentric rings around each point's nearest pivot.

    By the triangle inequality, the search can stop once the next ring's inner radius exceeds the
    point's distance to the pivot plus its distance to the nearest centre found so far.
    """

    def __init__(self, centres: np.ndarray):
        self._centres = centres
        self._pivots = centres[:: -(-len(centres) // _PIVOTS)]
        self._rings = []
        for pivot in self._pivots:
            radii = np.linalg.norm(centres - pivot, axis=1)
            rings = np.split(
                np.argsort(radii).astype(np.int32),
                range(_RING_CENTRES, len(centres), _RING_CENTRES),
            )
            self._rings.append([(radii[ring[0]], ring) for ring in rings])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest centre and the distance to it."""
        nearest_pivots, pivot_distances = _find_nearest(points, self._pivots)
        labels = np.zeros(len(points), np.int64)
        distances = np.full(len(points), np.inf)
        for pivot, rings in enumerate(self._rings):
            active = np.flatnonzero(nearest_pivots == pivot)
            for inner_radius, ring in rings:
                active = active[
                    pivot_distances[active] + distances[active] >= inner_radius
                ]
                if not len(active):
                    break
                ring_labels, ring_distances = _find_nearest(
                    points[active], self._centres[ring]
                )
                is_closer = ring_distances < distances[active]
                labels[active[is_closer]], distances[active[is_closer]] = (
                    ring[ring_labels[is_closer]],
                    ring_distances[is_closer],
                )
        return labels, np.linalg.norm(points - self._centres[labels], axis=1)


def fit(
    df: DataFrame,
    point: Column,
    k: int,
    tolerance: float,
    seeds: range,
    seeding_steps: int,
) -> np.ndarray:
    """Fit once per seed and return the best run's centres: ``k``, or fewer if there are too few distinct points."""
    pack_udf = arrow_udf(lambda points: _packed(_to_matrix(points)), "binary")
    with SavedCopy(
        df.groupBy(pack_udf(point).alias("point")).agg(F.count("*").alias("weight"))
    ) as weighted_df:
        points_df = weighted_df.coalesce(
            df.sparkSession.sparkContext.defaultParallelism
        )
        runs = [
            _run_k_means(points_df, k, tolerance, seed, seeding_steps) for seed in seeds
        ]
        if len(runs) == 1:
            return runs[0]
        return min(
            runs, key=lambda centres: points_df.agg(F.sum(_cost(centres))).first()[0]
        )


def nearest_centre(point: Column, centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to ``point``, an array of doubles."""
    index = CentreIndex(centres)
    return arrow_udf(
        lambda points: pa.array(index.nearest(_to_matrix(points))[0], pa.int32()), "int"
    )(point)


def _run_k_means(
    points_df: DataFrame, k: int, tolerance: float, seed: int, seeding_steps: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    candidates = _sample_candidate_centres(points_df, k, seed, seeding_steps)
    candidates, weights = _run_sweep(
        points_df, candidates, _unassigned_region_ids(len(candidates)), tolerance
    )
    centres = _k_means_plus_plus(candidates, weights, k, rng)
    sizes = np.bincount(
        CentreIndex(centres).nearest(candidates)[0], weights, len(centres)
    )
    unconverged = np.arange(len(centres))
    for sweep in count(1):
        previous_centres = centres
        max_rows = REGION_ROWS * min(sweep / _WARMUP_SWEEPS, 1)
        centres, sizes = _run_sweep(
            points_df,
            centres,
            _assign_regions(centres, sizes, unconverged, max_rows, rng),
            tolerance,
        )
        unconverged = np.flatnonzero(
            np.linalg.norm(centres - previous_centres, axis=1) > tolerance
        )
        logger.info(
            "k-means sweep %d moved %d of %d centres",
            sweep,
            len(unconverged),
            len(centres),
        )
        if not len(unconverged):
            return centres


def _cost(centres: np.ndarray) -> Column:
    index = CentreIndex(centres)
    num_dims = centres.shape[1]
    squared_distance_udf = arrow_udf(
        lambda points: pa.array(
            index.nearest(_unpack_points(points, num_dims))[1] ** 2
        ),
        "double",
    )
    return col("weight") * squared_distance_udf("point")


def _sample_candidate_centres(
    points_df: DataFrame, k: int, seed: int, steps: int
) -> np.ndarray:
    """Sample one point, then up to ``2 * k`` more per step, weighted by squared distance to the nearest candidate."""
    (first_point,) = (
        points_df.orderBy(xxhash64(lit(seed), "point")).select("point").first()
    )
    candidates = np.frombuffer(first_point)[None]
    for step in range(steps):
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), lit(step), "point"), 12) + 0.5
        ) / float(2**52)
        ranked_df = points_df.select(
            "point", (_cost(candidates) / log(uniform)).alias("rank")
        )
        sample = ranked_df.orderBy("rank").limit(2 * k).toArrow()
        candidates = np.vstack(
            [
                candidates,
                _unpack_points(sample["point"], candidates.shape[1])[
                    sample["rank"].to_numpy() < 0
                ],
            ]
        )
    return candidates


def _k_means_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``k`` initial centres from ``points`` using weighted k-means++."""
    if len(points) <= k:
        return points
    selected, costs = [], np.full(len(points), np.inf)
    centred = points - points.mean(axis=0)
    cumulative_weights = np.cumsum(weights)
    squared_norms = (centred * centred).sum(axis=1)
    while len(selected) < k and cumulative_weights[-1] > 0:
        selected.append(
            i := np.searchsorted(
                cumulative_weights, rng.random() * cumulative_weights[-1], side="right"
            )
        )
        costs = np.minimum(
            costs,
            weights
            * np.maximum(
                squared_norms + squared_norms[i] - centred @ (2 * centred[i]), 0
            ),
        )
        costs[i] = 0
        cumulative_weights = np.cumsum(costs)
    return points[selected]


def _unassigned_region_ids(num_centres: int) -> np.ndarray:
    """Return negative IDs for centres outside any region, used only to distribute their partial sums across tasks."""
    return -1 - np.arange(num_centres) // _SUMMED_CENTRES


def _assign_regions(
    centres: np.ndarray,
    sizes: np.ndarray,
    unconverged: np.ndarray,
    max_rows: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return each centre's region ID, randomly bisecting unconverged centres and their neighbours to fit ``max_rows``."""
    is_neighbour = np.zeros(len(centres), bool)
    num_neighbours = min(_NEIGHBOURS, len(centres))
    for _, scores in _iter_distance_scores(centres[unconverged], centres):
        is_neighbour[
            np.argpartition(scores, num_neighbours - 1)[:, :num_neighbours]
        ] = True
    regions = _unassigned_region_ids(len(centres))
    pending = [np.flatnonzero(is_neighbour)]
    region_counter = count()
    while pending:
        group = pending.pop()
        if len(group) > 1 and sizes[group].sum() <= max_rows:
            regions[group] = next(region_counter)
        elif len(group) > 1:
            members = centres[group]
            split_centres = rng.choice(members, 2, replace=False)
            split_centres, _ = _run_lloyd(
                members,
                np.ones(len(group)),
                _find_nearest(members, split_centres)[0],
                split_centres,
                np.inf,
            )
            is_left = _find_nearest(members, split_centres)[0] == 0
            pending += (
                [group[is_left], group[~is_left]]
                if 0 < is_left.sum() < len(group)
                else np.array_split(group, 2)
            )
    return regions


def _run_sweep(
    points_df: DataFrame, centres: np.ndarray, regions: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run one sweep and return the updated centres and cluster weights. Empty clusters keep their centres."""
    index = CentreIndex(centres)
    num_dims = centres.shape[1]

    def to_record_batch(
        labels: np.ndarray, weights: np.ndarray, points: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {**_mean_columns(labels, weights, points), "region": regions[labels]}
        )

    def assign_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centres)
        sizes = np.zeros(len(centres))
        for batch in _coalesce_batches(batches):
            points = _unpack_points(batch["point"], num_dims)
            weights = batch["weight"].to_numpy()
            labels, _ = index.nearest(points)
            no_region = regions[labels] < 0
            _accumulate_cluster_sums(
                sums, sizes, labels[no_region], weights[no_region], points[no_region]
            )
            yield to_record_batch(
                labels[~no_region], weights[~no_region], points[~no_region]
            )
        non_empty = np.flatnonzero(sizes)
        yield to_record_batch(
            non_empty, sizes[non_empty], sums[non_empty] / sizes[non_empty, None]
        )

    def update_centres(group: pa.Table) -> pa.Table:
        cluster_ids, labels = np.unique(
            group["cluster"].to_numpy(), return_inverse=True
        )
        points = _unpack_points(group["point"], num_dims)
        weights = group["weight"].to_numpy()
        is_region = group["region"][0].as_py() >= 0
        means, sizes = _run_lloyd(
            points,
            weights,
            labels,
            centres[cluster_ids],
            tolerance if is_region else np.inf,
        )
        return pa.table(_mean_columns(cluster_ids, sizes, means))

    # An explicit partition count stops Spark from coalescing these small but compute-heavy partitions.
    num_partitions = min(
        shuffle_partitions(points_df), 2 * int(max(regions.max(), 0)) + 4
    )
    assigned_df = points_df.mapInArrow(
        assign_points, f"{_MEANS_SCHEMA}, region long"
    ).repartition(num_partitions, "region")
    with SavedCopy(
        assigned_df.groupBy("region").applyInArrow(update_centres, _MEANS_SCHEMA)
    ) as updates_df:
        updates = updates_df.toArrow()
    new_centres = centres.copy()
    sizes = np.zeros(len(centres))
    labels = updates["cluster"].to_numpy()
    new_centres[labels], sizes[labels] = (
        _unpack_points(updates["point"], num_dims),
        updates["weight"].to_numpy(),
    )
    return new_centres, sizes


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine small batches so that enough points share each pivot for an efficient search."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _POINT_BATCH_SIZE:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _run_lloyd(
    points: np.ndarray,
    weights: np.ndarray,
    labels: np.ndarray,
    centres: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm from ``labels`` until converged within ``tolerance``; return centres and their weights.

    A point is re-evaluated only when centre shifts may have closed the margin between its two nearest centres.
    """
    sums = np.zeros_like(centres)
    sizes = np.zeros(len(centres))
    margins = np.zeros(len(points))
    _accumulate_cluster_sums(sums, sizes, labels, weights, points)
    while True:
        previous_centres = centres
        centres = np.divide(
            sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
        )
        shifts = np.linalg.norm(centres - previous_centres, axis=1)
        if not shifts.max() > tolerance:
            return centres, sizes
        margins -= shifts[labels] + shifts.max()
        stale = np.flatnonzero(margins < 0)
        new_labels, margins[stale] = _find_nearest_with_margin(points[stale], centres)
        is_changed = new_labels != labels[stale]
        reassigned = stale[is_changed]
        _accumulate_cluster_sums(
            sums, sizes, labels[reassigned], -weights[reassigned], points[reassigned]
        )
        labels[reassigned] = new_labels[is_changed]
        _accumulate_cluster_sums(
            sums, sizes, labels[reassigned], weights[reassigned], points[reassigned]
        )


def _accumulate_cluster_sums(
    sums: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    points: np.ndarray,
) -> None:
    sizes += np.bincount(labels, weights, len(sizes))
    for axis, values in enumerate(points.T):
        sums[:, axis] += np.bincount(labels, weights * values, len(sizes))


def _iter_distance_scores(
    points: np.ndarray, centres: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each batch's slice and scores: squared distances to all ``centres`` minus the point's squared norm."""
    squared_norms = np.einsum("ij,ij->i", centres, centres)
    scaled_centres = -2 * centres.T
    batch_size = max(_DISTANCE_BATCH_SIZE // len(centres), 1)
    for start in range(0, len(points), batch_size):
        scores = points[start : start + batch_size] @ scaled_centres
        scores += squared_norms
        yield slice(start, start + batch_size), scores


def _scores_to_distances(points: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(scores + np.einsum("ij,ij->i", points, points), 0))


def _find_nearest(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.zeros(len(points), np.int64)
    best = np.zeros(len(points))
    for batch, scores in _iter_distance_scores(points, centres):
        labels[batch] = scores.argmin(axis=1)
        best[batch] = scores[np.arange(len(scores)), labels[batch]]
    return labels, _scores_to_distances(points, best)


def _find_nearest_with_margin(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.zeros(len(points), np.int64)
    best = np.zeros(len(points))
    second_best = np.zeros(len(points))
    for batch, scores in _iter_distance_scores(points, centres):
        row_indices, labels[batch] = np.arange(len(scores)), scores.argmin(axis=1)
        best[batch], scores[row_indices, labels[batch]] = (
            scores[row_indices, labels[batch]],
            np.inf,
        )
        second_best[batch] = scores[row_indices, scores.argmin(axis=1)]
    return labels, _scores_to_distances(points, second_best) - _scores_to_distances(
        points, best
    )


def _mean_columns(labels: np.ndarray, weights: np.ndarray, points: np.ndarray) -> dict:
    return {
        "cluster": labels,
        "weight": weights.astype(np.int64),
        "point": _packed(points),
    }


def _to_matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1)


def _packed(points: np.ndarray) -> pa.Array:
    """Serialize each point to binary, which Spark stores and shuffles much faster than an array."""
    buffers = [None, pa.py_buffer(points.tobytes())]
    return pa.Array.from_buffers(
        pa.binary(8 * points.shape[1]), len(points), buffers
    ).cast(pa.binary())


def _unpack_points(points: pa.Array | pa.ChunkedArray, num_dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(points.to_numpy(zero_copy_only=False))).reshape(
        -1, num_dims
    )
