"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from skyledger.functions.columns import ColumnOrName
from skyledger.llm.batches import decode_texts, make_text_udf
from skyledger.llm.words import hash_values, rolling_hashes
from skyledger.operators.grouping import first_per_key
from skyledger.sources.scratch import SavedCopy

MIN_SCORE = 0.7
MAX_EXAMPLES = 20_000
EXAMPLES_PER_LEARNER = 2_500

# Punctuation runs are separate tokens and case is preserved, as both are strong quality signals.
_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")

# A token that completes a bigram already seen within this many tokens is replaced by a special repetition
# token, so the model learns a weight for repetition in general rather than for the specific words repeated.
_REPETITION_WORDS = 12
_REPETITION_FEATURE = 1


@dataclass(frozen=True)
class Features:
    """Word n-grams of up to ``max_words`` words, hashed into ``2 ** hash_bits`` features plus a final bias term."""

    max_words: int = 2
    hash_bits: int = 20

    @property
    def count(self) -> int:
        return 2**self.hash_bits + 1

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's feature indices and values: L2-normalised n-gram counts, and 1 for the bias."""
        tokens = hash_values(map(str.encode, _TOKEN_PATTERN.findall(text)))
        bigrams = rolling_hashes(tokens, 2)
        for lag in range(1, _REPETITION_WORDS + 1):
            tokens[lag + 1 :][bigrams[lag:] == bigrams[:-lag]] = _REPETITION_FEATURE
        ngrams = np.concatenate(
            [rolling_hashes(tokens, length) for length in range(1, self.max_words + 1)]
        )
        indices, counts = np.unique(
            (ngrams >> (64 - self.hash_bits)).astype(np.int32), return_counts=True
        )
        return np.append(indices, self.count - 1), np.append(
            counts / math.sqrt(counts @ counts or 1), 1.0
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser. ``alpha`` and ``beta`` set the learning rates; ``l1`` keeps the weights sparse."""

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 6

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, int]], feature_count: int
    ) -> np.ndarray:
        """Train for ``epochs`` passes over (feature indices, values, label) examples and return the weights."""
        z = np.zeros(feature_count)
        grad_sq_sum = np.zeros(feature_count)
        for _ in range(self.epochs):
            for indices, values, label in examples:
                old_sq_sum = grad_sq_sum[indices]
                weights = self._weights(z[indices], old_sq_sum)
                gradient = (_sigmoid(weights @ values) - label) * values
                grad_sq_sum[indices] = new_sq_sum = old_sq_sum + gradient**2
                z[indices] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
                )
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A sparse model: at most ``features.count`` non-zero ``weights`` and their feature ``indices``."""

    features: Features
    indices: np.ndarray
    weights: np.ndarray

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is high quality. Texts without tokens are scored by the bias alone."""
        features = self.features
        dense_weights = np.zeros(self.features.count, np.float32)
        dense_weights[self.indices] = self.weights
        broadcast_weights = SparkSession.active().sparkContext.broadcast(dense_weights)

        def predict_probability(text: str) -> float:
            indices, values = features.of(text)
            return _sigmoid(broadcast_weights.value[indices] @ values)

        return make_text_udf(predict_probability, "double")(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table."""
        row = {**vars(self.features), "indices": self.indices, "weights": self.weights}
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(path).first()
        features = Features(row.max_words, row.hash_bits)
        return cls(
            features, np.array(row.indices, np.int64), np.array(row.weights, np.float32)
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    examples_per_learner: int = EXAMPLES_PER_LEARNER,
    features: Features = Features(),
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a model on the full text of at most ``max_examples`` documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label``: 1 for high quality, 0 for low. Examples are partitioned across
    learners, each a task with about ``examples_per_learner`` examples, and the learners' weights are averaged.
    The model does not depend on how the inputs are partitioned.

    Null ids and labels are ignored. If an id has multiple labels or texts, the minimum is used. With no
    training examples, every text scores 0.5.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    deduped_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
    )

    def fit_learner(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("draw")
        texts = decode_texts(examples["text"])
        targets = examples["label"].to_pylist()
        weights = ftrl.fit(
            [(*features.of(text), label) for text, label in zip(texts, targets)],
            features.count,
        )
        indices = np.flatnonzero(weights)
        return pa.table({"feature": indices, "weight": weights[indices]})

    with SavedCopy(
        deduped_labels.orderBy("draw", "doc_id").limit(max_examples)
    ) as sample:
        num_learners = max(math.ceil(sample.count() / examples_per_learner), 1)
        texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
        examples = first_per_key(texts, ["doc_id"], ["text"]).withColumn(
            "learner", pmod("draw", lit(num_learners))
        )
        # An explicit partition count stops Spark from coalescing these small but compute-heavy partitions.
        by_learner = examples.repartition(2 * num_learners, "learner").groupBy(
            "learner"
        )
        weights = by_learner.applyInArrow(fit_learner, "feature long, weight double")
        # Cast to decimal so the sum does not depend on aggregation order.
        mean = (
            F.sum(col("weight").cast("decimal(24, 12)")).cast("double") / num_learners
        )
        model = (
            weights.groupBy("feature")
            .agg(mean.cast("float").alias("weight"))
            .toArrow()
            .sort_by("feature")
        )
    return QualityModel(
        features, model["feature"].to_numpy(), model["weight"].to_numpy()
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``, unchanged.

    Texts are scored in full, and null is treated as empty text. Duplicate rows are kept or dropped together,
    other columns do not affect the score, and empty input gives empty output.
    """
    return docs.filter(model.score("text") >= min_score)
