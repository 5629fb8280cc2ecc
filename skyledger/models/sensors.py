"""Impute a report's missing ground flag or velocity from its other sensor readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.numbers import clamp
from skyledger.models.trees import BinnedTree
from skyledger.operators.cleaning import MAX_VELOCITY, plausible_velocity

_HEIGHT_BINS = {"baro_altitude": 250, "geo_altitude": 250, "vertical_rate": 2}

GROUND_TREE = BinnedTree({"velocity": 10, **_HEIGHT_BINS}, depth=5)
VELOCITY_TREE = BinnedTree({"on_ground": 1, **_HEIGHT_BINS}, depth=7)


def train_ground_state(reports: DataFrame, model_path: str) -> None:
    """Train the ground state model on reports with a non-null ``on_ground`` and save it to a new directory."""
    GROUND_TREE.train(reports, col("on_ground"), model_path)


def score_ground_state(reports: DataFrame, model_path: str) -> DataFrame:
    """Add ``p_ground``, the fraction of similar training reports on the ground, and the ``predicted`` flag."""
    scored = GROUND_TREE.predict(reports, model_path, "p_ground")
    return scored.withColumns(
        {"p_ground": clamp("p_ground", 0, 1), "predicted": col("p_ground") >= 0.5}
    )


def train_velocity(reports: DataFrame, model_path: str) -> None:
    """Train the velocity model on reports with a plausible velocity and save it to a new directory."""
    VELOCITY_TREE.train(reports, plausible_velocity(), model_path)


def impute_velocity(reports: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_velocity`` and set implausible ``velocity`` values to null."""
    return VELOCITY_TREE.predict(reports, model_path, "predicted_velocity").withColumns(
        {
            "velocity": plausible_velocity(),
            "predicted_velocity": clamp("predicted_velocity", 0, MAX_VELOCITY),
        }
    )
