"""Identify flight phases, such as climb, cruise and descent, by k-means clustering of all reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, stddev_pop

from skyledger.functions.numbers import is_finite
from skyledger.models.clustering import k_means
from skyledger.operators.cleaning import plausible_velocity
from skyledger.sources.scratch import SavedCopy

# Feature columns, in the sort order used to number the phases.
MEASURES = ("baro_altitude", "velocity", "vertical_rate")

# Outliers from faulty readings can trap a single run in a poor local optimum.
_NUM_STARTS = 4

# A run converges when no centre moves by more than this many standard deviations.
_TOLERANCE = 1e-3

_PHASE_SCHEMA = "cluster_no int, baro_altitude double, velocity double, vertical_rate double, reports long"


def flight_phases(reports: DataFrame, clusters: int = 5) -> DataFrame:
    """Return the centre and report count of each airborne phase. Features are scaled to unit variance for fitting."""
    is_usable = (
        ~col("on_ground")
        & plausible_velocity().isNotNull()
        & is_finite("baro_altitude")
    )
    with SavedCopy(
        reports.filter(is_usable & is_finite("vertical_rate")).select(*MEASURES)
    ) as airborne:
        phase_stats = _fit_phase_clusters(airborne, clusters)
    rows = [
        (cluster_no, *stats) for cluster_no, stats in enumerate(sorted(phase_stats), 1)
    ]
    phases = reports.sparkSession.createDataFrame(rows, _PHASE_SCHEMA)
    return phases.select(
        "cluster_no", "velocity", "baro_altitude", "vertical_rate", "reports"
    )


def _fit_phase_clusters(airborne: DataFrame, k: int) -> list[tuple]:
    """Return a tuple per cluster of the best run: the centre in original units, followed by the report count."""
    scales = [
        stddev or 1.0 for stddev in airborne.agg(*map(stddev_pop, MEASURES)).first()
    ]
    scaled_features = array(
        *(col(name) / scale for name, scale in zip(MEASURES, scales))
    )
    centres, clustered = k_means(
        airborne, scaled_features, k, _TOLERANCE, _NUM_STARTS, seeding_steps=k
    )
    sizes = clustered.groupBy("cluster").count().collect()
    return [(*(centres[cluster] * scales).tolist(), size) for cluster, size in sizes]
