"""Tests for aircraft tracks and derived metrics, using inputs small enough to verify by hand."""

import pytest

from skyledger.operators import aircraft, operations, tracks
from tests.builders import NAN, NOON, NOON_EPOCH, archive, report, values

KM_PER_DEGREE = 111.195


def make_position_report(
    minute: int, longitude: float, on_ground: bool | None = False, **overrides: object
) -> dict:
    """Build a position report on the equator, timestamped `minute` minutes after noon."""
    position = {"latitude": 0.0, "longitude": float(longitude)}
    return report(
        time_position=at(minute),
        snapshot_time=at(minute),
        on_ground=on_ground,
        **position | overrides
    )


def at(minute: int) -> int:
    return NOON_EPOCH + 60 * minute


def approx_km(degrees: float):
    return pytest.approx(degrees * KM_PER_DEGREE, abs=0.01)


def test_track_is_ordered_by_time_and_deduplicated_by_earliest_poll(spark):
    reports = archive(
        spark,
        make_position_report(30, -179),
        make_position_report(0, 5, snapshot_id=2),
        make_position_report(0, 179),
        make_position_report(10, NAN),
        make_position_report(20, 181),
    )
    assert values(
        tracks.aircraft_tracks(reports),
        "fix_no",
        "longitude",
        "gap_seconds",
        "total_km",
    ) == [
        (1, 179.0, None, 0.0),
        (2, -179.0, 1800, approx_km(2)),
    ]


def test_flight_leg_tolerates_one_missed_poll_but_splits_after_two(spark):
    reports = archive(
        spark,
        make_position_report(0, 0, True),
        make_position_report(30, 1),
        make_position_report(105, 4, None),
        make_position_report(181, 9),
        make_position_report(211, 10, True),
    )
    assert values(
        tracks.flight_legs(reports), "start_time", "fixes", "distance_km", "landed"
    ) == [
        (at(30), 2, approx_km(3), False),
        (at(181), 1, 0.0, True),
    ]


def test_position_jump_requires_implausible_distance_from_both_neighbours(spark):
    reports = archive(
        spark,
        make_position_report(0, 90),
        make_position_report(30, 1),
        make_position_report(60, 2),
        make_position_report(90, 50),
        make_position_report(120, 4),
        make_position_report(150, 5),
    )
    assert values(tracks.position_jumps(reports), "longitude") == [50.0]


def test_resampling_does_not_extrapolate_or_interpolate_across_long_gaps(spark):
    reports = archive(
        spark,
        make_position_report(2, 0),
        make_position_report(10, 8),
        make_position_report(100, 20),
    )
    assert values(
        tracks.resample(reports), "grid_time", "longitude", "interpolated"
    ) == [
        (at(5), 3.0, True),
        (at(10), 8.0, False),
        (at(100), 20.0, False),
    ]


def test_trip_requires_airborne_fix_and_different_destination_cell(spark):
    flown = [
        make_position_report(0, -0.5, True),
        make_position_report(30, 1),
        make_position_report(45, 2, None),
        make_position_report(60, 3, True),
    ]
    towed = [make_position_report(90, 3.5, None), make_position_report(120, 4, True)]
    circuit = [make_position_report(150, 5), make_position_report(180, 4.5, True)]
    assert values(tracks.route_counts(archive(spark, *flown, *towed, *circuit))) == [
        (0, -1, 0, 3, 1, 1, 3600)
    ]


def test_turnaround_spans_gap_between_consecutive_flights(spark):
    reports = archive(
        spark,
        make_position_report(0, 0, True),
        make_position_report(30, 1),
        make_position_report(60, 2, True),
        make_position_report(90, 2, True),
        make_position_report(120, 3),
        make_position_report(150, 4),
    )
    assert values(operations.aggregate_turnarounds(reports)) == [
        (0, 2, 1, 5400, 5400.0)
    ]


def test_airline_activity_excludes_implausible_segments(spark):
    private_report = make_position_report(0, 0, icao24="private", callsign="N123AB")
    reports = archive(
        spark,
        make_position_report(0, 0),
        make_position_report(30, 3),
        make_position_report(60, 90),
        private_report,
    )
    assert values(operations.aggregate_airline_activity(reports)) == [
        (NOON.date(), "TST", 1, 1, 1800, approx_km(3))
    ]


def test_emergency_episode_ends_when_squawk_is_no_longer_reported(spark):
    squawks = {0: "7700", 30: "7700", 60: "1200", 90: "7600", 120: "7700"}
    reports = archive(
        spark,
        *(
            make_position_report(minute, 0, squawk=code)
            for minute, code in squawks.items()
        )
    )
    assert values(
        operations.emergency_episodes(reports), "first_poll_time", "meaning", "polls"
    ) == [
        (at(0), "general_emergency", 2),
        (at(90), "radio_failure", 1),
        (at(120), "general_emergency", 1),
    ]


def test_emergency_episode_ends_on_different_squawk_but_not_on_null(spark):
    squawks = {0: "7700", 30: "1200", 60: "7700", 90: None, 120: "7700"}
    reports = archive(
        spark,
        *(
            make_position_report(minute, 0, squawk=code)
            for minute, code in squawks.items()
        )
    )
    assert values(
        operations.emergency_episodes(reports), "first_poll_time", "polls"
    ) == [(at(0), 1), (at(60), 2)]


def test_shared_address_requires_distinct_callsigns_in_same_poll(spark):
    shared = [report("000000", callsign=callsign) for callsign in ("A1", "B2", "C3")]
    repeated = [
        report(callsign="A1"),
        report(callsign=" A1 "),
        report(callsign="B2", snapshot_id=2),
    ]
    assert values(
        aircraft.find_shared_addresses(archive(spark, *shared, *repeated))
    ) == [("000000", 1, 2, 3)]
