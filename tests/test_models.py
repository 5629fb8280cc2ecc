"""Tests for ML model accuracy on held-out data and for the absence of data leakage."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col

from skyledger.functions.times import to_epoch
from skyledger.models import clustering, faults, regional_k_means
from skyledger.models.corridors import air_corridors
from skyledger.models.phases import MEASURES, flight_phases
from skyledger.queries import estimates, movement
from skyledger.sources.datasets import read_dataset
from tests.builders import NOON, NOON_EPOCH, archive, report, values, window
from tests.odd_data import generate_edge_case_datasets, write_datasets

TRAINING_CUTOFF_EPOCH = to_epoch(estimates.TRAINING_CUTOFF)


def run(query, spark, folder: str) -> pd.DataFrame:
    return query(spark, folder).toArrow().to_pandas()


@pytest.fixture(scope="module")
def reports(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/state_vectors.parquet")


def test_ground_state_classifier_meets_balanced_accuracy_threshold(
    spark, data_dir, reports
):
    scored = run(estimates.ground_state_classifier, spark, data_dir)
    assert (
        len(scored)
        == (
            reports.on_ground.isna() | (reports.snapshot_time >= TRAINING_CUTOFF_EPOCH)
        ).sum()
    )
    assert (scored.predicted == scored.on_ground).groupby(
        scored.on_ground
    ).mean().mean() >= 0.93


def test_velocity_imputation_outperforms_median_baseline(spark, data_dir, reports):
    scored = run(estimates.velocity_imputation, spark, data_dir)
    train_labels = reports.velocity[
        reports.velocity.between(0, 350)
        & (reports.snapshot_time < TRAINING_CUTOFF_EPOCH)
    ]
    assert len(scored) == len(reports) - len(train_labels)
    predictions = scored.predicted_velocity, train_labels.median()
    model_mae, baseline_mae = (
        (scored.velocity - prediction).abs().mean() for prediction in predictions
    )
    assert model_mae <= 0.35 * baseline_mae


def test_landing_forecast_meets_roc_auc_threshold(spark, data_dir):
    scored = run(estimates.landing_forecast, spark, data_dir)
    landings = scored.landed.sum()
    roc_auc = (scored.p_landed.rank()[scored.landed].mean() - (landings + 1) / 2) / (
        len(scored) - landings
    )
    assert roc_auc >= 0.82


def test_traffic_forecast_outperforms_country_mean_baseline(spark, data_dir):
    scored = run(estimates.traffic_forecast, spark, data_dir)
    staging = pd.read_parquet(f"{data_dir}/staging_metrics.parquet")
    history = staging[staging.window_start < estimates.TRAINING_CUTOFF]
    country_means = scored.origin_country.map(
        history.groupby("origin_country").total_flights.mean()
    )
    predictions = scored.predicted_flights, country_means.fillna(
        history.total_flights.mean()
    )
    model_error, baseline_error = (
        (scored.total_flights - prediction).abs().sum() for prediction in predictions
    )
    assert model_error <= 0.8 * baseline_error


@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (estimates.ground_state_classifier, "p_ground", 1),
        (estimates.velocity_imputation, "predicted_velocity", 350),
        (estimates.landing_forecast, "p_landed", 1),
        (estimates.traffic_forecast, "predicted_flights", 100),
        (estimates.sensor_fault_scores, "fault_score", 9),
    ],
)
def test_predictions_stay_in_range_for_edge_cases(
    spark, odd_dir, query, column, highest
):
    predictions = run(query, spark, odd_dir)[column]
    assert len(predictions) and predictions.between(0, highest).all()


@pytest.mark.parametrize(
    ("query", "column", "changed"),
    [
        (estimates.ground_state_classifier, "p_ground", {"on_ground": True}),
        (estimates.velocity_imputation, "predicted_velocity", {"velocity": 1.0}),
    ],
)
def test_labels_after_training_cutoff_do_not_leak(
    spark, odd_dir, tmp_path, query, column, changed
):
    rows = [
        row | changed if row["snapshot_time"] >= TRAINING_CUTOFF_EPOCH else row
        for row in generate_edge_case_datasets()["state_vectors"]
    ]
    relabelled_dir = write_datasets(tmp_path, {"state_vectors": rows})
    assert values(query(spark, relabelled_dir), column) == pytest.approx(
        values(query(spark, odd_dir), column)
    )


def test_traffic_forecast_uses_only_history_for_seen_and_unseen_countries(
    spark, tmp_path
):
    history = [
        window(flights=10, window_start=NOON - timedelta(days=3, hours=hours))
        for hours in range(48)
    ]
    folder = write_datasets(
        tmp_path,
        {"staging_metrics": [*history, window("Arland", 999), window("Newland", 999)]},
    )
    assert values(
        estimates.traffic_forecast(spark, folder), "predicted_flights"
    ) == pytest.approx([10, 10])


def test_flight_phases_form_five_clusters_with_low_inertia(spark, data_dir, reports):
    phases = run(estimates.flight_phase_clusters, spark, data_dir).sort_values(
        "cluster_no"
    )
    feature_cols = list(MEASURES)
    points = reports.loc[
        reports.on_ground.eq(False) & reports.velocity.between(0, 350), feature_cols
    ].to_numpy()
    points = points[np.isfinite(points).all(axis=1)]
    squared_distances = (
        ((points[:, None] - phases[feature_cols].to_numpy()) / points.std(axis=0)) ** 2
    ).sum(axis=2)
    assert (
        list(phases.cluster_no) == [1, 2, 3, 4, 5]
        and phases.baro_altitude.is_monotonic_increasing
    )
    assert list(phases.reports) == list(np.bincount(squared_distances.argmin(axis=1)))
    assert squared_distances.min(axis=1).mean() <= 0.75


@pytest.mark.parametrize(
    "speeds",
    [[100.0], [100.0, 100.0, 300.0], [1.0, 1.01, 1.02, 1.03, 1.04, 1.05, 300.0]],
)
def test_flight_phases_have_one_cluster_per_distinct_point_up_to_five(spark, speeds):
    cluster_sizes = values(
        flight_phases(archive(spark, *(report(velocity=speed) for speed in speeds))),
        "reports",
    )
    assert (len(cluster_sizes), sum(cluster_sizes)) == (
        min(5, len(set(speeds))),
        len(speeds),
    )


def test_centroids_equal_cluster_means_for_two_dense_groups(spark):
    speeds = np.array(
        [start + step / 1000 for start in (1, 300) for step in range(100)]
    )
    phases = values(
        flight_phases(archive(spark, *(report(velocity=speed) for speed in speeds))),
        "velocity",
        "reports",
    )
    assert len(phases) == 5 and sum(
        speed * size for speed, size in phases
    ) == pytest.approx(speeds.sum(), abs=1.5)
    assert sum(speed < 2 for speed, _ in phases) in (2, 3)


def test_corridors_drop_outlier_fixes_and_leave_all_outlier_flights_unassigned(spark):
    longitudes = {
        "good": [0, 2, 4, 6, 8],
        "glitch": [0, 2, 120, 6, 8],
        "shared": [0, 90],
    }
    fixes = [
        report(
            icao24, longitude=float(longitude), time_position=NOON_EPOCH + 1800 * poll
        )
        for icao24, track in longitudes.items()
        for poll, longitude in enumerate(track)
    ]
    actual = values(
        air_corridors(archive(spark, *fixes), corridors=2),
        "corridor_no",
        "flights",
        "via_longitude",
    )
    assert (
        actual[0] == (None, 1, None) and sum(flights for _, flights, _ in actual) == 3
    )
    assert all(
        via_longitude == pytest.approx(4, abs=0.01)
        for _, _, via_longitude in actual[1:]
    )


def test_every_flight_is_in_a_nearby_corridor_or_counted_as_unassigned(spark, data_dir):
    actual = run(estimates.air_corridor_discovery, spark, data_dir)
    assert (
        actual.flights.sum()
        == movement.flight_legs(spark, data_dir).where("fixes > 1").count()
    )
    corridors = actual.dropna(subset="corridor_no")
    assert (
        len(corridors) == len(actual) - 1 and corridors.spread_km.between(0, 250).all()
    )
    assert corridors.flights.sum() > 0.4 * actual.flights.sum()


def test_corridors_cluster_by_shape_regardless_of_direction(spark):
    routes = {
        "direct": ([(50, 0), (50, 4), (50, 8)], 9),
        "detour": ([(50, 0), (53, 4), (50, 8)], 6),
        "date-line": ([(-20, 176), (-20, 179.8), (-20, -176)], 4),
    }
    rng, fixes = random.Random(2), []
    for name, (waypoints, flights) in routes.items():
        for flight in range(flights):
            for poll, (latitude, longitude) in enumerate(waypoints[:: (-1) ** flight]):
                position = {
                    "latitude": latitude + rng.uniform(-0.1, 0.1),
                    "longitude": float(longitude),
                }
                fixes.append(
                    report(
                        f"{name}-{flight}",
                        time_position=NOON_EPOCH + 1800 * poll,
                        **position,
                    )
                )
    corridors_df = air_corridors(archive(spark, *fixes), corridors=3)
    assert values(corridors_df, "corridor_no", "flights", "via_latitude") == [
        (corridor_no, flights, pytest.approx(waypoints[1][0], abs=0.1))
        for corridor_no, (waypoints, flights) in enumerate(routes.values(), 1)
    ]


def test_k_means_with_large_k_converges_on_all_rows_without_mllib(spark, monkeypatch):
    monkeypatch.setattr(regional_k_means, "REGION_ROWS", 2000)
    monkeypatch.delattr(clustering, "KMeans")
    points = np.random.default_rng(1).uniform(-1000, 1000, (5000, 3))
    points = np.vstack([points, points[:500], np.zeros((3000, 3))])
    df = spark.createDataFrame(pd.DataFrame(points, columns=["x", "y", "z"]))
    centroids, clustered_df = clustering.k_means(df, array("x", "y", "z"), 300, 1e-6)
    actual = clustered_df.toArrow().to_pandas()
    distances = np.linalg.norm(
        actual[["x", "y", "z"]].to_numpy()[:, None] - np.array(centroids), axis=2
    )
    assert (len(centroids), len(actual)) == (300, len(points))
    assert list(actual.cluster) == list(distances.argmin(axis=1))
    assert actual.groupby("cluster").mean().to_numpy() == pytest.approx(
        np.array(centroids), abs=1e-5
    )


def test_k_means_caps_large_k_at_distinct_point_count(spark):
    df = spark.range(600).select((col("id") % 3 / 7).alias("x"))
    centroids, clustered_df = clustering.k_means(df, array("x"), 300, 1e-6, starts=2)
    assert sorted(np.ravel(centroids)) == pytest.approx([0, 1 / 7, 2 / 7])
    assert values(clustered_df.groupBy("cluster").count(), "count") == [200] * 3


def test_pruned_nearest_centroid_search_matches_brute_force():
    centroids, points = np.random.default_rng(2).standard_cauchy((2, 1500, 4))
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    labels, min_distances = regional_k_means.CentreIndex(centroids).nearest(points)
    assert list(labels) == list(
        distances.argmin(axis=1)
    ) and min_distances == pytest.approx(distances.min(axis=1))


def test_inconsistent_readings_are_flagged_as_faults(spark, data_dir):
    profile = faults.fit_baseline_profile(
        read_dataset(spark, data_dir, "state_vectors")
    )
    # Synthetic faults that all pass the fixed range checks used in cleaning.
    faulty = [
        report(on_ground=True),
        report(geo_altitude=500.0),
        report(vertical_rate=60.0),
        report(velocity=5.0),
    ]
    healthy = [report(velocity=230.0), report(velocity=None, vertical_rate=None)]
    scored = faults.score_faults(archive(spark, *faulty, *healthy), profile)
    assert values(scored.where("is_fault AND passes_limits"), "pos") == [0, 1, 2, 3]
