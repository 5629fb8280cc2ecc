"""Predict which airborne aircraft will be on the ground at the next poll."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from skyledger.functions.numbers import clamp
from skyledger.functions.times import POLL_SECONDS
from skyledger.models.trees import BinnedTree
from skyledger.operators import tracks

# Maximum gap for the next fix to count as part of the next poll.
HORIZON_SECONDS = 2400

_READING_BINS = {"baro_altitude": 500, "velocity": 25, "vertical_rate": 2}

LANDING_TREE = BinnedTree({**_READING_BINS, "since_ground": POLL_SECONDS}, depth=6)


def build_landing_features(reports: DataFrame) -> DataFrame:
    """Build point-in-time features and a label for every airborne fix.

    The label ``landed`` is the ground flag of the fix at ``next_time``, or null if that fix is not from
    the next poll. No other columns use future data.
    """
    current_fix = struct("time_position")
    next_fix = col("next")
    return (
        tracks.scan_tracks(
            reports,
            "on_ground",
            *_READING_BINS,
            latest={"last_ground": tracks.is_on_ground},
        )
        .filter(~col("on_ground"))
        .select(
            "icao24",
            "time_position",
            *_READING_BINS,
            tracks.seconds_between(col("last_ground"), current_fix).alias(
                "since_ground"
            ),
            next_fix["time_position"].alias("next_time"),
            when(
                tracks.follows_within(current_fix, next_fix, HORIZON_SECONDS),
                next_fix["on_ground"],
            ).alias("landed"),
        )
    )


def train_landing_model(features_df: DataFrame, model_path: str) -> None:
    """Train the landing model on the labelled rows and save it to a new directory."""
    LANDING_TREE.train(features_df, col("landed"), model_path)


def forecast_landings(features_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``p_landed``, the probability of being on the ground at the next poll."""
    return LANDING_TREE.predict(features_df, model_path, "p_landed").withColumn(
        "p_landed", clamp("p_landed", 0, 1)
    )
