"""Decision trees over sensor readings, trained on all reports in a single pass.

Trees suit this data because relationships between readings are abrupt and non-linear, and missing values
are informative. Training scans its input once per level, so readings are first binned and aggregated
into one weighted example per combination of bins. This yields the same tree as training on the
individual binned reports, while the training set stays bounded as the archive grows.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, count, lit, rint

from skyledger.functions.numbers import clamp, finite_or_null
from skyledger.models import SEED

# Readings map to bins -60 to 60, with bin 0 centred on zero.
_LAST_BIN = 60
_MISSING_BIN = -_LAST_BIN - 1


@dataclass(frozen=True)
class BinnedTree:
    """A regression tree over binned features. For binary labels, predictions are probabilities."""

    bin_widths: Mapping[str, float]
    """Maps each feature column to its bin width, the finest resolution available to the tree."""
    depth: int

    def train(self, df: DataFrame, label: Column, model_path: str) -> None:
        """Train on the rows with a non-null ``label`` and save the model to a new directory."""
        examples = (
            df.filter(label.isNotNull())
            .groupBy(*self._bins())
            .agg(avg(label.cast("double")).alias("label"), count("*").alias("weight"))
        )
        # A placeholder with negligible weight lets training succeed on empty input, where the tree predicts 0.
        placeholder = df.sparkSession.range(1, numPartitions=1).select(
            *(lit(_MISSING_BIN) for _ in self.bin_widths), lit(0.0), lit(1e-9)
        )
        estimator = DecisionTreeRegressor(
            maxDepth=self.depth,
            maxBins=2 * _LAST_BIN + 2,
            weightCol="weight",
            minWeightFractionPerNode=5e-4,
            seed=SEED,
        )
        estimator.fit(
            examples.union(placeholder).withColumn(
                "features", _to_feature_vector(*self.bin_widths)
            )
        ).save(model_path)

    def predict(self, df: DataFrame, model_path: str, prediction_col: str) -> DataFrame:
        """Load the saved model and add its predictions as ``prediction_col``."""
        model = DecisionTreeRegressionModel.load(model_path).setPredictionCol(
            prediction_col
        )
        return model.transform(
            df.withColumn("features", _to_feature_vector(*self._bins()))
        ).drop("features")

    def _bins(self) -> list[Column]:
        def bin_column(name: str, width: float) -> Column:
            bin_index = rint(finite_or_null(col(name).cast("double")) / width)
            return coalesce(
                clamp(bin_index, -_LAST_BIN, _LAST_BIN).cast("int"), lit(_MISSING_BIN)
            )

        return [
            bin_column(name, width).alias(name)
            for name, width in self.bin_widths.items()
        ]


def _to_feature_vector(*bins: Column | str) -> Column:
    return array_to_vector(array(*bins).cast("array<double>"))
