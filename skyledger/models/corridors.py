"""Detect air corridors by clustering flights with similar paths, regardless of direction."""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    get,
    greatest,
    least,
    lit,
    reverse,
    row_number,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from skyledger.functions import geo
from skyledger.functions.columns import numeric_array_literal
from skyledger.models.clustering import k_means
from skyledger.operators import tracks
from skyledger.operators.cleaning import MAX_VELOCITY
from skyledger.operators.grouping import join_lookup
from skyledger.sources.scratch import SavedCopy

WAYPOINTS = 5

# The waypoints that define a corridor's centre line.
_WAYPOINT_INDICES = {"from": 0, "via": WAYPOINTS // 2, "to": WAYPOINTS - 1}

_CLUSTERS_PER_ROOT = 4

# k-means has converged when no centre moves farther than this.
_CONVERGENCE_TOLERANCE_KM = 1.0


def build_flight_paths(reports: DataFrame) -> SavedCopy:
    """Resample each flight with at least two fixes to a ``path`` of Earth-centred waypoints evenly spaced in time.

    Fixes that imply an impossible speed relative to their neighbours are dropped as faulty. A flight
    with no valid fixes has a null path.
    """
    leg_keys = ["icao24", "leg_no"]
    fix = tracks.current_fix()
    is_plausible = (
        col("step_km") * 1000
        <= tracks.seconds_between(col("previous"), fix) * MAX_VELOCITY
    )
    endpoints = when(is_plausible, array(col("previous").dropFields("on_ground"), fix))
    with SavedCopy(
        tracks.assign_flight_legs(reports)
        .filter("continues_leg")
        .select(*leg_keys, endpoints.alias("ends"))
    ) as segments:
        start_time = F.min(col("ends")[0]["time_position"])
        end_time = F.max(col("ends")[1]["time_position"])
        time_aggs = [
            (start_time + (end_time - start_time) * i / (WAYPOINTS - 1)).alias(
                f"due_{i}"
            )
            for i in range(WAYPOINTS)
        ]
        waypoint_times = [col(f"due_{i}") for i in range(WAYPOINTS)]
        positions = [col(f"position_{i}") for i in range(WAYPOINTS)]
        path = array(*(array(*geo.cartesian_km(position)) for position in positions))
        return SavedCopy(
            join_lookup(segments, segments.groupBy(*leg_keys).agg(*time_aggs), leg_keys)
            .groupBy(*leg_keys, *waypoint_times)
            .agg(
                *(
                    _position_at(timestamp).alias(f"position_{i}")
                    for i, timestamp in enumerate(waypoint_times)
                )
            )
            .select(*leg_keys, when(waypoint_times[0].isNotNull(), path).alias("path"))
        )


def _position_at(timestamp: Column) -> Column:
    """Build an aggregate that interpolates a flight's position at ``timestamp`` from the nearest segment ``ends``."""
    start, end = col("ends")[0], col("ends")[1]
    before = F.max(
        when(end["time_position"] <= timestamp, end).when(
            start["time_position"] <= timestamp, start
        )
    )
    after = F.min(
        when(start["time_position"] >= timestamp, start).when(
            end["time_position"] >= timestamp, end
        )
    )
    fraction = try_divide(
        timestamp - before["time_position"], tracks.seconds_between(before, after)
    )
    return geo.interpolate(before, after, coalesce(fraction, lit(0.0)))


def _path_features(path: Column) -> Column:
    """Encode a path as a direction-invariant feature vector, so that similar paths have similar vectors.

    Each waypoint is paired with its counterpart from the other end. A pair contributes its midpoint and
    the upper triangle of ``h h' / |h|``, where ``h`` is the vector from the midpoint to either waypoint.
    """
    features = []
    for i in range(WAYPOINTS // 2):
        waypoint, opposite = path[i], path[WAYPOINTS - 1 - i]
        half_chord = [(waypoint[axis] - opposite[axis]) / 2 for axis in range(3)]
        norm = greatest(
            sqrt(sum(component * component for component in half_chord)), lit(1.0)
        )
        features += [(waypoint[axis] + opposite[axis]) / 2 for axis in range(3)]
        features += [
            a * b / norm for a, b in combinations_with_replacement(half_chord, 2)
        ]
    return concat(array(*features), path[WAYPOINTS // 2])


def _centre_line(shape: np.ndarray) -> list[float]:
    """Decode a mean :func:`_path_features` vector into start, middle and end coordinates."""
    scatter_matrix = np.zeros((3, 3))
    scatter_matrix[np.triu_indices(3)] = shape[3:9]
    eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrix, UPLO="U")
    half_chord = eigenvalues[-1] * eigenvectors[:, -1]
    return np.concatenate(
        [shape[:3] - half_chord, shape[-3:], shape[:3] + half_chord]
    ).tolist()


def _with_centre_line(flights: DataFrame, corridors: int | None) -> DataFrame:
    """Cluster the flights and add each cluster's centre line as ``line`` (null for flights without a path)."""
    with_path = flights.dropna(subset="path")
    k = corridors or math.ceil(_CLUSTERS_PER_ROOT * math.sqrt(with_path.count()))
    centres, clustered = k_means(
        with_path, _path_features(col("path")), k, _CONVERGENCE_TOLERANCE_KM
    )
    line = get(
        numeric_array_literal(list(map(_centre_line, centres)) or [[]]), "cluster"
    )
    return clustered.withColumn("line", line).unionByName(
        flights.filter("path IS NULL"), allowMissingColumns=True
    )


def _distance_from_line(path: Column) -> Column:
    flight_line = concat(*(path[i] for i in _WAYPOINT_INDICES.values()))
    squared_diffs = zip_with(flight_line, "line", lambda x, y: (x - y) * (x - y))
    return sqrt(
        aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        / len(_WAYPOINT_INDICES)
    )


def air_corridors(
    reports: DataFrame, corridors: int | None = None, half_width_km: float = 250.0
) -> DataFrame:
    """Cluster the paths from :func:`build_flight_paths` into air corridors with k-means, busiest first.

    A corridor is defined by the start, middle and end of its centre line. ``flights`` counts the flights
    within ``half_width_km`` of these points, and ``spread_km`` is their mean distance. All other flights are
    counted in an extra row with a null ``corridor_no``. ``corridors`` caps the number of corridors; by
    default, the cap scales with the square root of the flight count.
    """
    line = col("line")
    offset = least(
        _distance_from_line(col("path")), _distance_from_line(reverse("path"))
    )
    waypoints = {
        name: geo.cartesian_to_position(*(line[3 * i + axis] for axis in range(3)))
        for i, name in enumerate(_WAYPOINT_INDICES)
    }
    rank_window = Window.orderBy(line.isNull(), desc("flights"), line)
    with build_flight_paths(reports) as flights:
        return SavedCopy(
            _with_centre_line(flights, corridors)
            .withColumn("offset", offset)
            .withColumns(
                {
                    name: when(col("offset") <= half_width_km, col(name))
                    for name in ("line", "offset")
                }
            )
            .groupBy(line)
            .agg(
                count("*").alias("flights"),
                count_distinct("icao24").alias("aircraft"),
                avg("offset").alias("spread_km"),
                when(
                    line.isNotNull(),
                    geo.distance_km(waypoints["from"], waypoints["to"]),
                ).alias("length_km"),
                *(
                    position[axis].alias(f"{name}_{axis}")
                    for name, position in waypoints.items()
                    for axis in ("latitude", "longitude")
                ),
            )
            .select(
                when(line.isNotNull(), row_number().over(rank_window)).alias(
                    "corridor_no"
                ),
                "*",
            )
            .drop("line")
        ).rows
