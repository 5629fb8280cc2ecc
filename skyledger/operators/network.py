"""Airfield detection and route network analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    posexplode,
    struct,
)

from skyledger.functions import geo
from skyledger.operators import graphs
from skyledger.operators.grouping import join_lookup
from skyledger.sources.scratch import SavedCopy

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _cell_struct(lat_cell: Column, lon_cell: Column) -> Column:
    return struct(lat_cell.alias("lat_cell"), lon_cell.alias("lon_cell"))


def discover_airfields(
    reports: DataFrame, cells_per_degree: int = 100, min_reports: int = 3
) -> DataFrame:
    """Detect airfields by clustering adjacent grid cells (about 1 km by default) that have on-ground reports."""
    cell_aircraft_totals = SavedCopy(
        reports.filter(col("on_ground") & geo.has_position())
        .groupBy(geo.grid_cell(geo.point(), cells_per_degree).alias("node"), "icao24")
        .agg(
            count("*").alias("reports"),
            F.sum("latitude").alias("latitude"),
            F.sum("longitude").alias("longitude"),
        )
    ).rows
    cell_counts = cell_aircraft_totals.groupBy("node").agg(
        F.sum("reports").alias("reports")
    )
    active_cells = cell_counts.filter(col("reports") >= min_reports).select("node")

    node = col("node")
    neighbours = (
        _cell_struct(node["lat_cell"] + dlat, node["lon_cell"] + dlon)
        for dlat, dlon in _NEIGHBOUR_OFFSETS
    )
    adjacent_cells = active_cells.select(
        node.alias("src"), explode(array(*neighbours)).alias("dst")
    ).join(active_cells.select(node.alias("dst")), "dst", "left_semi")
    with SavedCopy(adjacent_cells) as edges:
        components = graphs.connected_components(edges)
    airfield_cells = active_cells.join(components, "node", "left").select(
        node, coalesce("component", node).alias("airfield")
    )
    return (
        join_lookup(cell_aircraft_totals, airfield_cells, ["node"])
        .groupBy("airfield.lat_cell", "airfield.lon_cell")
        .agg(
            count_distinct(node).alias("cells"),
            F.sum("reports").alias("reports"),
            count_distinct("icao24").alias("aircraft"),
            *(
                (F.sum(axis) / F.sum("reports")).alias(axis)
                for axis in ("latitude", "longitude")
            ),
        )
    )


def _build_route_edges(routes: DataFrame) -> DataFrame:
    return SavedCopy(
        routes.select(
            _cell_struct(col("from_lat"), col("from_lon")).alias("src"),
            _cell_struct(col("to_lat"), col("to_lon")).alias("dst"),
            "trips",
            "min_seconds",
        )
    ).rows


def rank_hubs(routes: DataFrame) -> DataFrame:
    """Compute departures, arrivals and trip-weighted PageRank for each node in the ``routes`` network."""
    edges = _build_route_edges(routes)
    traffic = (
        edges.select(posexplode(array("src", "dst")).alias("arrives", "node"), "trips")
        .groupBy("node")
        .agg(
            F.sum(col("trips") * (1 - col("arrives"))).alias("departures"),
            F.sum(col("trips") * col("arrives")).alias("arrivals"),
        )
    )
    scores = graphs.page_rank(edges.select("src", "dst", col("trips").alias("weight")))
    return traffic.join(scores, "node").select(
        "node.*", "departures", "arrivals", "score"
    )


def compute_route_reachability(routes: DataFrame) -> DataFrame:
    """Compute the minimum hop count and minimum flight time to each node from the node with the most departures."""
    edges = _build_route_edges(routes)
    departures = edges.groupBy(col("src").alias("node")).agg(
        F.sum("trips").alias("trips")
    )
    busiest_hub = departures.orderBy(desc("trips"), "node").limit(1)
    weighted_edges = edges.select(
        "src", "dst", lit(1).alias("hops"), col("min_seconds").alias("travel_seconds")
    )
    return graphs.shortest_paths(weighted_edges, busiest_hub).select(
        "node.*", "hops", "travel_seconds"
    )
