"""Proximity detection between aircraft in the same poll."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    try_subtract,
    xxhash64,
)

from skyledger.functions import geo
from skyledger.functions.numbers import clamp, is_finite
from skyledger.operators.graphs import connected_components
from skyledger.operators.grouping import join_lookup, shuffle_partitions
from skyledger.sources.scratch import SavedCopy

AIRCRAFT_PER_BLOCK = 1000

# Width of a search grid box, as a multiple of the separation threshold on the same axis.
_BOX_SIZE_FACTOR = 8

# The search margin is padded slightly so that rounding errors cannot cause a missed pair.
_BOX_MARGIN = 1.000001 / _BOX_SIZE_FACTOR

# Box indices are clamped to this magnitude so that they fit in a long. Only extreme outliers reach it.
_MAX_BOX_INDEX = 2.0**62


@dataclass(frozen=True)
class Separation:
    """Proximity thresholds. Two aircraft are close if they are within all three."""

    distance_km: float = 10.0
    altitude_m: float = 300.0
    seconds: int = 60


DEFAULT_SEPARATION = Separation()


def close_encounters(
    silver: DataFrame,
    separation: Separation = DEFAULT_SEPARATION,
    block_aircraft: int = AIRCRAFT_PER_BLOCK,
) -> DataFrame:
    """Find pairs of airborne aircraft that are close in position, altitude and time within one poll.

    This is a spatial self-join on a grid over altitude, time and three Earth-centred axes, which has no
    discontinuity at the antimeridian or the poles. An aircraft near the upper boundary of its box is
    replicated to the adjacent box, giving fewer than two boxes per aircraft on average. To avoid duplicates,
    a pair is emitted only in the box where the two are not both replicated along the same axis. Boxes are small
    on every axis, so comparisons stay proportional to matches. To mitigate skew, a box with more than
    ``block_aircraft`` aircraft is split into blocks of about that size, and block pairs are spread across all tasks.
    """
    return _find_close_pairs(silver, separation, block_aircraft).selectExpr(
        "snapshot_id",
        "a.icao24 AS icao24_a",
        "b.icao24 AS icao24_b",
        "distance_km",
        "altitude_gap",
    )


def encounter_groups(
    silver: DataFrame,
    separation: Separation = DEFAULT_SEPARATION,
    block_aircraft: int = AIRCRAFT_PER_BLOCK,
) -> DataFrame:
    """Group :func:`close_encounters` into connected components, returning each aircraft's group and neighbour count."""
    edges = SavedCopy(build_encounter_edges(silver, separation, block_aircraft)).rows
    components = connected_components(edges)
    group_sizes = components.groupBy("component").agg(count("*").alias("group_size"))
    degrees = edges.groupBy(col("src").alias("node")).agg(
        F.sum("neighbours").alias("neighbours")
    )
    return join_lookup(
        components.join(degrees, "node"), group_sizes, ["component"]
    ).select(
        "node.*",
        col("component.icao24").alias("group_icao24"),
        "group_size",
        "neighbours",
    )


def build_encounter_edges(
    silver: DataFrame,
    separation: Separation = DEFAULT_SEPARATION,
    block_aircraft: int = AIRCRAFT_PER_BLOCK,
) -> DataFrame:
    """Build a bounded number of ``src`` to ``dst`` edges per aircraft, preserving the encounter graph's connectivity.

    Aircraft in the same :func:`_fine_grid_cell` are all connected, so one edge to the neighbour with the lowest
    ``icao24`` represents all ``neighbours`` in that cell. Pairs are aggregated map-side by the task that finds
    them, so the full set of pairs is never shuffled or materialized.
    """
    directions = (
        struct(col(f"{side}.icao24"), col(other_side).alias("other"))
        for side, other_side in ("ab", "ba")
    )
    directed_pairs = _find_close_pairs(silver, separation, block_aircraft).select(
        "snapshot_id", inline(array(*directions))
    )
    edges = directed_pairs.groupBy(
        "snapshot_id", "icao24", *_fine_grid_cell(col("other"), separation)
    ).agg(F.min("other.icao24").alias("lowest"), count("*").alias("neighbours"))
    return edges.selectExpr(
        "struct(snapshot_id, icao24) AS src",
        "struct(snapshot_id, lowest AS icao24) AS dst",
        "neighbours",
    )


def _fine_grid_cell(aircraft: Column, separation: Separation) -> list[Column]:
    """Return an aircraft's cell in a grid fine enough that all aircraft in a cell are within ``separation``."""
    spatial_indices = [
        floor(3 * km / separation.distance_km) for km in geo.cartesian_km(aircraft)
    ]
    bin_widths = {
        "baro_altitude": separation.altitude_m / 3,
        "time_position": max(separation.seconds // 3, 1),
    }
    # Bin with modulo rather than division, because it stays exact even for extreme outliers.
    return [
        *spatial_indices,
        *(
            aircraft[name] - aircraft[name] % width
            for name, width in bin_widths.items()
        ),
    ]


def _box_index(coordinate: Column) -> Column:
    return floor(clamp(coordinate, -_MAX_BOX_INDEX, _MAX_BOX_INDEX))


def _assign_to_boxes(silver: DataFrame, separation: Separation) -> DataFrame:
    """Assign each airborne ``aircraft`` to every ``box`` it is compared in. ``visiting`` is a bitmask of replicated axes."""
    has_required_fields = (
        col("icao24").isNotNull()
        & col("time_position").isNotNull()
        & is_finite("baro_altitude")
    )
    aircraft_cols = [
        "icao24",
        "time_position",
        "baro_altitude",
        "latitude",
        "longitude",
    ]
    airborne = silver.filter(
        ~col("on_ground") & has_required_fields & geo.has_position()
    ).select("snapshot_id", *aircraft_cols)
    x, y, z = geo.cartesian_km(geo.point())
    axes = {
        "x": x / separation.distance_km,
        "y": y / separation.distance_km,
        "z": z / separation.distance_km,
        "level": col("baro_altitude") / separation.altitude_m,
        "moment": col("time_position") / max(separation.seconds, 1),
    }
    gridded = SavedCopy(airborne).rows.withColumns(
        {axis: value / _BOX_SIZE_FACTOR for axis, value in axes.items()}
    )
    gridded = gridded.withColumn("visiting", lit(0))
    for bit, axis in enumerate(axes):
        base_index = _box_index(col(axis))
        gridded = (
            gridded.withColumn(
                "step",
                explode(
                    sequence(lit(0), _box_index(col(axis) + _BOX_MARGIN) - base_index)
                ),
            )
            .withColumns(
                {
                    axis: base_index + col("step"),
                    "visiting": col("visiting") + shiftleft("step", bit),
                }
            )
            .drop("step")
        )
    return gridded.select(
        struct("snapshot_id", *axes).alias("box"),
        struct(*aircraft_cols, "visiting").alias("aircraft"),
    )


def _find_close_pairs(
    silver: DataFrame, separation: Separation, block_aircraft: int
) -> DataFrame:
    """Return one row per close pair: ``snapshot_id``, aircraft ``a`` and ``b``, ``distance_km`` and ``altitude_gap``."""
    gridded = _assign_to_boxes(silver, separation).withColumn(
        "box_hash", xxhash64("box")
    )
    hot_boxes = (
        gridded.groupBy("box_hash")
        .agg(ceil(count("*") / block_aircraft).alias("blocks"))
        .filter("blocks > 1")
    )
    with_block_counts = gridded.join(
        SavedCopy(hot_boxes).rows, "box_hash", "left"
    ).fillna({"blocks": 1})
    join_keys = [*gridded.select("box.*").columns, "block_a", "block_b"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        replicated = with_block_counts.select(
            "box.*",
            col("aircraft").alias(side),
            pmod(xxhash64("aircraft.icao24"), "blocks").alias(f"block_{side}"),
            explode(sequence(lit(0), col("blocks") - 1)).alias(f"block_{other_side}"),
        )
        # A broadcast join, or coalescing these small but expensive partitions, would put a hot box back in one task.
        return replicated.repartition(shuffle_partitions(silver), *join_keys).hint(
            "merge"
        )

    a, b = col("a"), col("b")
    is_canonical_pair = (a["visiting"].bitwiseAND(b["visiting"]) == 0) & (
        a["icao24"] < b["icao24"]
    )
    time_gap = try_subtract(a["time_position"], b["time_position"])
    altitude_gap = F.abs(a["baro_altitude"] - b["baro_altitude"])
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), join_keys)
        .filter(
            is_canonical_pair
            & time_gap.between(-separation.seconds, separation.seconds)
        )
        .select(
            "snapshot_id",
            a,
            b,
            geo.distance_km(a, b).alias("distance_km"),
            altitude_gap.alias("altitude_gap"),
        )
        .filter(
            (col("altitude_gap") < separation.altitude_m)
            & (col("distance_km") < separation.distance_km)
        )
    )
