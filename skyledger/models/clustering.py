"""Run k-means to convergence on the full dataset, using MLlib or, for large k, regional k-means."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from skyledger.models import SEED, regional_k_means

# MLlib is slow for large k: each of hundreds of iterations is a Spark job comparing every row with every centre.
_MAX_MLLIB_CLUSTERS = 256


def k_means(
    df: DataFrame,
    point: Column,
    k: int,
    tolerance: float,
    starts: int = 1,
    seeding_steps: int = 2,
) -> tuple[list[np.ndarray], DataFrame]:
    """Return the centres of the best of ``starts`` runs, and ``df`` with the nearest centre's index as ``cluster``.

    ``point`` is an array of doubles. A run converges when no centre moves by more than ``tolerance``. Fewer
    than ``k`` centres are returned if there are fewer than ``k`` distinct points.
    """
    min_point, max_point = df.agg(F.min(point), F.max(point)).first()
    if min_point == max_point:
        # MLlib requires at least two distinct points.
        return [np.array(min_point)] if min_point else [], df.withColumn(
            "cluster", lit(0)
        )
    if k > _MAX_MLLIB_CLUSTERS:
        centres = regional_k_means.fit(
            df, point, k, tolerance, range(SEED, SEED + starts), seeding_steps
        )
        return list(centres), df.withColumn(
            "cluster", regional_k_means.nearest_centre(point, centres)
        )
    features_df = df.withColumn("features", array_to_vector(point))
    estimator = KMeans(
        k=k,
        tol=tolerance,
        initSteps=seeding_steps,
        maxIter=2**31 - 1,
        predictionCol="cluster",
    )
    models = (estimator.setSeed(SEED + run).fit(features_df) for run in range(starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.clusterCenters(), best_model.transform(features_df).drop(
        "features"
    )
