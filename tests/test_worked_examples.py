"""Test query edge cases on small synthetic datasets against hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from skyledger.cli import available_queries
from tests.builders import (
    INF,
    NAN,
    NOON,
    NOON_EPOCH,
    NOW,
    make_archive_rows,
    payload,
    report,
    snapshot,
    values,
    window,
)
from tests.odd_data import write_datasets

QUERIES = available_queries()

TODAY, DAY = NOON.date(), timedelta(days=1)


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given datasets and returns sorted rows, optionally selecting columns."""
    return lambda query_name, *columns, **datasets: values(
        QUERIES[query_name](spark, write_datasets(tmp_path, datasets)), *columns
    )


def test_poll_gaps_use_half_hour_intervals_up_to_now(run):
    snapshots = [
        snapshot(snapshot_id, None, landed_at=at(minutes))
        for snapshot_id, minutes in enumerate([0, 29.9, 90, 299])
    ]
    assert run(
        "poll_gaps",
        bronze_snapshots=[
            *snapshots,
            snapshot(9, None, feed="south", landed_at=at(330)),
        ],
    ) == [
        ("north", at(30), at(90), 2, False),
        ("north", at(120), at(270), 5, False),
        ("north", at(300), NOW, 2, True),
    ]


def test_repeated_payloads_require_exact_feed_and_payload_match(run):
    snapshots = [
        snapshot(snapshot_id, body)
        for snapshot_id, body in enumerate(
            ["{}", "{ }", "{}", None, None, "", "", "{}"]
        )
    ]
    result = run(
        "repeated_payloads",
        bronze_snapshots=[*snapshots, snapshot(8, "{}", feed="North")],
    )
    assert [(row[0], row[2], row[4]) for row in result] == [
        (2, 0, 1),
        (6, 5, 1),
        (7, 0, 2),
    ]


def test_rolling_volume_baseline_spans_snapshot_blocks(run):
    counts = [10] * 1000 + [30] * 24 + [9, 10, 0] + [30] * 30
    snapshots = [
        snapshot(snapshot_id, f'{{"states": {[0] * count}}}')
        for snapshot_id, count in enumerate(counts)
    ]
    result = run(
        "snapshot_volume_drops",
        "snapshot_id",
        "baseline",
        "is_degraded",
        bronze_snapshots=snapshots,
    )
    assert len(result) == len(counts) and [
        snapshot_id for snapshot_id, _, is_degraded in result if is_degraded
    ] == [1024, 1026]
    assert [
        result[snapshot_id][1] for snapshot_id in (0, 1, 1023, 1024, 1027, 1028)
    ] == [None, 10, 10, 20, 20, 30]


def test_type_drift_distinguishes_numeric_strings_from_numbers(run):
    snapshots = [
        snapshot(1, '{"states": [[1, null], ["1"], 7]}'),
        snapshot(2, '{"states": [[2.5, {}], [3, [true]]]}'),
    ]
    assert [
        row[1:] for row in run("payload_type_drift", bronze_snapshots=snapshots)
    ] == [
        (0, "number", 3, 2, 1),
        (0, "string", 1, 1, 1),
        (1, "array", 1, 1, 2),
        (1, "null", 1, 1, 1),
        (1, "object", 1, 1, 2),
    ]


def test_only_a_passing_snapshot_ends_a_failure_streak(run):
    header = list(report())
    files = [
        {
            "snapshot_id": n,
            "feed": "north",
            "written_at": at(n * 1000),
            "column_names": header,
        }
        for n in range(4)
    ]
    rows = [
        report(snapshot_id=0),
        report(snapshot_id=0),
        report(snapshot_id=2),
        report(snapshot_id=3, velocity=-1.0),
    ]
    assert run("gate_failure_streaks", silver_files=files, silver_states=rows) == [
        (0, "north", at(0), "duplicate_key", 2, 2, at(2000)),
        (3, "north", at(3000), "negative_velocity", 1, 1, None),
    ]


def test_field_profile_excludes_non_finite_values_from_statistics(run):
    reports = make_archive_rows(
        *(
            report(velocity=velocity, true_track=None)
            for velocity in (0.0, -0.0, 4.0, 4.0, NAN, INF, None)
        )
    )
    stats_by_field = {
        row[1]: row[2:] for row in run("field_profile", state_vectors=reports)
    }
    assert stats_by_field["velocity"] == pytest.approx((1, 2, 4, 2, 0, 4, 2, 2))
    assert stats_by_field["true_track"] == (7, 0, 0, 0, None, None, None, None)


def test_lateness_percentiles_are_not_interpolated(run):
    reports = [
        report(time_position=NOON_EPOCH - delay)
        for delay in [-1, *[5] * 9, *[6] * 8, 1800, 1801]
    ]
    result = run(
        "report_lateness",
        state_vectors=make_archive_rows(*reports, report(time_position=None)),
    )
    assert result == [(NOON, 20, 5, 1800, 1801, 1801, 1, 1)]


def test_stage_counts_track_rows_through_gold_layer(run):
    passing = [
        report("a"),
        report("a"),
        report("b"),
        report("c", time_position=None, origin_country="Ébor"),
    ]
    failing = [
        report(snapshot_id=2, velocity=-1.0),
        report(snapshot_id=3, velocity=351.0),
    ]
    assert run("stage_counts", state_vectors=make_archive_rows(*passing, *failing)) == [
        (1, 4, 3, 2, True, 2, 1),
        (2, 1, 1, 1, False, 0, 0),
        (3, 1, 0, 0, False, 0, 0),
    ]


def test_rollup_weights_velocity_by_flight_count(run):
    metrics = [window("A", 1, avg_velocity=100.0), window("B", 3)]
    metrics.append(window("A", 5, avg_velocity=NAN, window_start=NOON - 14 * DAY))
    february = date(2026, 2, 1)
    march = date(2026, 3, 1)
    columns = (
        "level",
        "month_start",
        "origin_country",
        "total_flights",
        "weighted_velocity",
    )
    assert run("traffic_rollup", *columns, staging_metrics=metrics) == [
        ("all", None, None, 9, 175),
        ("country", None, "A", 6, 100),
        ("country", None, "B", 3, 200),
        ("month", february, None, 5, None),
        ("month", march, None, 4, 175),
        ("month_country", february, "A", 5, None),
        ("month_country", march, "A", 1, 100),
        ("month_country", march, "B", 3, 200),
    ]


def test_rolling_history_uses_inclusive_bounds_and_preserves_precision(run):
    velocity_by_minute = {
        0: 1e17,
        5: 3.0,
        1440: -1e17,
        2885: 0.12,
        2890: 0.13,
        2895: INF,
    }
    metrics = [
        window(window_start=at(minutes), avg_velocity=velocity)
        for minutes, velocity in velocity_by_minute.items()
    ]
    result = run("rolling_24h_history", staging_metrics=metrics)
    assert [(row[2], row[4]) for row in result] == [
        (1, 1e17),
        (2, 5e16),
        (3, 1.0),
        (1, 0.12),
        (2, 0.13),
        (3, 0.13),
    ]


def test_rank_changes_compare_only_with_previous_day(run):
    flight_counts = {
        ("A", 2): 1,
        ("B", 1): 1,
        ("C", 1): 3,
        ("A", 0): 4,
        ("B", 0): 4,
        ("C", 0): 2,
    }
    metrics = [
        window(country, count, window_start=NOON - days_ago * DAY)
        for (country, days_ago), count in flight_counts.items()
    ]
    assert run("rank_changes", staging_metrics=metrics)[-3:] == [
        (TODAY, "A", 4, 1, 0.4, None, None),
        (TODAY, "B", 4, 1, 0.4, 3, 1),
        (TODAY, "C", 2, 3, 0.2, -1, -2),
    ]


def test_weekly_profile_flags_tied_peaks(run):
    flight_counts = {0: 1, 5: 2, 10: 4, 55: 13, 60: 0, -1440 - 570: 3}
    metrics = [
        window(flights=n, window_start=at(minutes), on_ground_count=min(n, 1))
        for minutes, n in flight_counts.items()
    ]
    assert [
        row[1:] for row in run("weekly_traffic_profile", staging_metrics=metrics)
    ] == [
        (1, 12, 4, 5, 3, 0.2, True),
        (1, 13, 1, 0, 0, None, False),
        (7, 2, 1, 3, 3, 1 / 3, True),
    ]


def test_anomalies_require_seven_days_of_history_and_more_than_twofold_change(run):
    cases = {
        "surge": (7, 21),
        "double": (7, 20),
        "half": (7, 5),
        "drop": (7, 4),
        "young": (6, 99),
    }
    metrics = [
        window(country, flights_today) for country, (_, flights_today) in cases.items()
    ]
    for country, (history_days, _) in cases.items():
        metrics += [
            window(country, 10, window_start=NOON - days_ago * DAY)
            for days_ago in range(29 - history_days, 30)
        ]
    assert run("traffic_anomalies", staging_metrics=metrics) == [
        (TODAY, "drop", 4, 10, 7, "drop"),
        (TODAY, "surge", 21, 10, 7, "surge"),
    ]


def test_point_in_time_lookup_excludes_rows_loaded_after_search(run):
    metrics = [
        window("Ébor", 1),
        window("éBOR", 2, window_start=at(-1440), load_time=at(-1)),
        window("Ébor", 4, window_start=at(-1445)),
        window("Ébor", 8, window_start=at(-5), load_time=at(0.01)),
    ]
    search_texts = [" ébor\t", "Ebor", "Éb", None]
    searches = [
        {"search_id": n, "searched_at": NOON, "search_text": text}
        for n, text in enumerate(search_texts)
    ]
    result = run(
        "lookup_point_in_time", staging_metrics=metrics, country_searches=searches
    )
    assert result == [
        (0, 2, 3, NOON),
        (1, 0, 0, None),
        (2, 0, 0, None),
        (3, 0, 0, None),
    ]


def test_empty_exports_and_orphaned_rows_are_listed(run):
    files = [{"snapshot_id": 1, "feed": "north", "written_at": NOON}]
    datasets = {"silver_files": files, "silver_states": [report(snapshot_id=2)]}
    assert run("silver_export_sizes", **datasets) == [("north", TODAY, 0)]
    assert run("layer_scan", "snapshot_id", "feed", **datasets) == [(2, None)]


def test_density_grid_floors_coordinates_and_breaks_ties_lexicographically(run):
    position = {"latitude": -0.5, "longitude": 180.0}
    reports = [
        report("a", **position, origin_country="a"),
        report(None, **position, origin_country="Z", baro_altitude=None),
    ]
    result = run(
        "traffic_density_grid",
        state_vectors=make_archive_rows(*reports, report("off", latitude=90.5)),
    )
    assert result == [(TODAY, -1, 180, 2, 1, 0, 10000, "Z")]


def test_aircraft_count_as_new_only_once_across_countries(run):
    def make_report(icao24: str, days_ago: int, country: str, snapshot_id: int) -> dict:
        timestamps = dict.fromkeys(
            ["time_position", "last_contact"], NOON_EPOCH - 86400 * days_ago
        )
        return report(
            icao24, origin_country=country, snapshot_id=snapshot_id, **timestamps
        )

    earlier_reports = [make_report("old", 2, "B", 1), make_report("regular", 1, "B", 2)]
    today_reports = [
        *(make_report(icao24, 0, "A", 3) for icao24 in ("old", "regular", "new")),
        make_report("new", 0, "A", 4),
    ]
    assert run(
        "distinct_aircraft_daily",
        state_vectors=make_archive_rows(*earlier_reports, *today_reports),
    )[-1] == (TODAY, "A", 4, 3, 1, 1)


def test_cross_poll_dedup_keeps_earliest_report_per_position(run):
    reports = [
        report(snapshot_id=900),
        report(callsign=None),
        report(snapshot_id=950, velocity=999.0),
    ]
    columns = ("snapshot_id", "callsign", "times_seen", "last_snapshot_id")
    assert run(
        "cross_poll_dedup", *columns, state_vectors=make_archive_rows(*reports)
    ) == [(1, None, 2, 900)]


def test_country_history_is_case_sensitive_and_trims_whitespace(run):
    countries = {1: "Arland", 5: " Arland\t", 6: "ARLAND", 7: "Arland"}
    reports = make_archive_rows(
        *(
            report(snapshot_id=snapshot_id, origin_country=country)
            for snapshot_id, country in countries.items()
        )
    )
    assert [
        row[1:] for row in run("aircraft_country_history", state_vectors=reports)
    ] == [
        (1, "Arland", 1, 5, 2, False),
        (2, "ARLAND", 6, 6, 1, False),
        (3, "Arland", 7, 7, 1, True),
    ]


def test_low_density_cell_does_not_merge_airfields(run):
    reports = [
        report(
            f"a{aircraft_index}",
            on_ground=True,
            latitude=0.005 + cell / 100,
            longitude=0.005 + cell / 100,
        )
        for cell, count in enumerate([3, 3, 2, 3])
        for aircraft_index in range(count)
    ]
    result = run("airfield_discovery", state_vectors=make_archive_rows(*reports))
    assert result == [
        pytest.approx((0, 0, 2, 6, 3, 0.01, 0.01)),
        pytest.approx((3, 3, 1, 3, 3, 0.035, 0.035)),
    ]


def test_encounter_groups_are_connected_components_per_snapshot(run):
    connected_reports = [
        report(icao24, latitude=50 + 0.07 * index) for index, icao24 in enumerate("cba")
    ]
    isolated_reports = [report("far", latitude=51.0), report("later", snapshot_id=2)]
    assert run(
        "encounter_groups",
        state_vectors=make_archive_rows(*connected_reports, *isolated_reports),
    ) == [
        (1, "a", "a", 3, 1),
        (1, "b", "a", 3, 2),
        (1, "c", "a", 3, 1),
    ]


def test_forecast_writes_model_and_baseline_errors(spark, tmp_path):
    history = [
        window(flights=count, window_start=NOON - 7 * weeks_ago * DAY)
        for weeks_ago, count in [(1, 10), (2, 20)]
    ]
    data_dir = write_datasets(
        tmp_path, {"staging_metrics": [*history, window(flights=18), window("New", 11)]}
    )
    forecast = QUERIES["traffic_forecast"](
        spark, data_dir, store=f"{tmp_path}/errors"
    ).collect()
    model_error = sum(
        abs(row.predicted_flights - row.total_flights) for row in forecast
    )
    assert values(spark.read.parquet(f"{tmp_path}/errors")) == [
        pytest.approx((model_error, 3 + 4))
    ]
