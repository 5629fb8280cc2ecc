"""Approximate aggregations and ML models over the report archive and the staging table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.times import timestamp_literal, to_epoch
from skyledger.models import corridors, faults, landings, phases, sensors, traffic
from skyledger.operators import sketches
from skyledger.operators.cleaning import plausible_velocity
from skyledger.sources.datasets import read_dataset
from skyledger.sources.scratch import SavedCopy, new_scratch_path
from skyledger.sources.table import save_result

logger = logging.getLogger(__name__)

# Models are trained on data before this timestamp and score the remaining data.
TRAINING_CUTOFF = datetime(2026, 3, 8)


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "state_vectors")


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft per day and country."""
    return sketches.estimate_distinct_aircraft(_read_archive(spark, data_dir))


def approx_rolling_aircraft(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Save hourly sketches and use them to estimate distinct aircraft over a rolling 24-hour window."""
    sketches_df = sketches.build_hourly_aircraft_sketches(
        _read_archive(spark, data_dir)
    )
    return sketches.estimate_rolling_aircraft(
        save_result(sketches_df, store or new_scratch_path(spark, "sketches"))
    )


def approx_velocity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate airborne velocity quantiles per country."""
    return sketches.estimate_velocity_quantiles(_read_archive(spark, data_dir))


def approx_frequent_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent callsigns, with approximate counts."""
    return sketches.find_frequent_callsigns(_read_archive(spark, data_dir))


def ground_state_classifier(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = TRAINING_CUTOFF,
    store: str | None = None,
) -> DataFrame:
    """Train an ``on_ground`` classifier on sensor readings and score all reports outside the training set."""
    reports_df = _read_archive(spark, data_dir)
    model_path = store or new_scratch_path(spark, "ground-model")
    is_training = col("on_ground").isNotNull() & (col("snapshot_time") < to_epoch(cut))
    sensors.train_ground_state(reports_df.filter(is_training), model_path)
    predictions_df = sensors.score_ground_state(
        reports_df.filter(~is_training), model_path
    )
    return predictions_df.select(
        "snapshot_id", "pos", "on_ground", "p_ground", "predicted"
    )


def velocity_imputation(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = TRAINING_CUTOFF,
    store: str | None = None,
) -> DataFrame:
    """Train a velocity model on altitude and vertical rate, and score all reports outside the training set."""
    reports_df = _read_archive(spark, data_dir)
    model_path = store or new_scratch_path(spark, "velocity-model")
    is_training = plausible_velocity().isNotNull() & (
        col("snapshot_time") < to_epoch(cut)
    )
    sensors.train_velocity(reports_df.filter(is_training), model_path)
    predictions_df = sensors.impute_velocity(
        reports_df.filter(~is_training), model_path
    )
    return predictions_df.select("snapshot_id", "pos", "velocity", "predicted_velocity")


def landing_forecast(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = TRAINING_CUTOFF,
    store: str | None = None,
) -> DataFrame:
    """Predict which airborne aircraft will be on the ground at the next poll; return probabilities and labels."""
    model_path = store or new_scratch_path(spark, "landing-model")
    labeled_df = SavedCopy(
        landings.build_landing_features(_read_archive(spark, data_dir)).dropna(
            subset="landed"
        )
    ).rows
    landings.train_landing_model(
        labeled_df.filter(col("next_time") < to_epoch(cut)), model_path
    )
    predictions_df = landings.forecast_landings(
        labeled_df.filter(col("time_position") >= to_epoch(cut)), model_path
    )
    return predictions_df.select("icao24", "time_position", "landed", "p_landed")


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = TRAINING_CUTOFF,
    store: str | None = None,
) -> DataFrame:
    """Forecast each country's flights per window from its history; return predicted and actual counts.

    Forecast and baseline errors are logged and saved to ``store``, which must be a new directory.
    """
    staging_df = read_dataset(spark, data_dir, "staging_metrics").select(
        "window_start", "origin_country", "total_flights"
    )
    is_training = col("window_start") < timestamp_literal(cut)
    predictions_df = traffic.fit_traffic(staging_df.filter(is_training)).predict(
        staging_df.filter(~is_training)
    )
    errors_df = save_result(
        traffic.forecast_errors(predictions_df),
        store or new_scratch_path(spark, "forecast-errors"),
    )
    logger.info(
        "absolute error: %s by the forecast, %s by the baseline", *errors_df.first()
    )
    return predictions_df.drop("baseline_flights")


def flight_phase_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airborne reports into five flight phases."""
    return phases.flight_phases(_read_archive(spark, data_dir))


def air_corridor_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flight trajectories by shape into air corridors and report the traffic on each."""
    return corridors.air_corridors(_read_archive(spark, data_dir))


def sensor_fault_scores(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Fit a co-occurrence profile of sensor readings and score each report by its rarest combination."""
    reports_df = _read_archive(spark, data_dir)
    profile_df = save_result(
        faults.fit_baseline_profile(reports_df),
        store or new_scratch_path(spark, "fault-model"),
    )
    return faults.score_faults(reports_df, profile_df)
