"""Tests for cleaning raw payloads into silver rows. The malformed payloads are synthetic."""

import json
import random

import pytest

from skyledger.operators import cleaning, payloads
from tests.builders import NAN, NOON_EPOCH, archive, payload, report, snapshots, values


@pytest.fixture(params=["payloads", "archive"])
def clean(request, spark):
    """Return a function that cleans one poll's reports, parametrized over raw payloads and decoded rows."""
    if request.param == "payloads":
        return lambda *reports, **options: cleaning.clean_payloads(
            snapshots(spark, payload(*reports)), **options
        )
    return lambda *reports, **options: cleaning.clean_states(
        archive(spark, *reports), **options
    )


def test_threshold_filters_keep_boundary_and_null_values(clean):
    valid_reports = [
        report("at-speed-limit", velocity=350.0),
        report("at-age-limit", time_position=NOON_EPOCH - 900),
        report("no-speed", velocity=None),
        report("no-time", time_position=None),
        report("reversing", velocity=-5.0),
        report("very-high", baro_altitude=20_000.0),
    ]
    invalid_reports = [
        report("too-fast", velocity=350.01),
        report("stale", time_position=NOON_EPOCH - 901),
        report("silent", velocity=None, baro_altitude=None),
        *(
            report(f"stateless-{n}", origin_country=name)
            for n, name in enumerate([None, "", "\t", " None"])
        ),
    ]
    assert values(clean(*valid_reports, *invalid_reports), "icao24") == sorted(
        entry["icao24"] for entry in valid_reports
    )


def test_deduplicates_to_latest_report_before_filtering(clean):
    silver_df = clean(
        report("a", velocity=1.0, last_contact=NOON_EPOCH - 1),
        report("a", velocity=2.0),
        report("a", velocity=3.0),
        report("a", velocity=4.0, last_contact=None),
        report("A", velocity=5.0),
        report("gone", last_contact=NOON_EPOCH - 1),
        report("gone", velocity=999.0),
        report(None, velocity=6.0),
        report(None, velocity=7.0),
    )
    assert values(silver_df, "icao24", "velocity") == [
        (None, 6.0),
        ("A", 5.0),
        ("a", 2.0),
    ]


def test_trims_text_and_defaults_null_flag_to_false(clean):
    silver_df = clean(
        report(" 007", callsign="  ", origin_country="　Ébor ", on_ground=None)
    )
    assert values(silver_df, "icao24", "callsign", "origin_country", "on_ground") == [
        (" 007", None, "Ébor", False)
    ]


def test_thresholds_are_configurable(clean):
    reports = (
        report("low"),
        report("high", baro_altitude=15_000.5),
        report("unknown", baro_altitude=None),
    )
    assert values(
        clean(*reports, rules=cleaning.CleaningRules(max_altitude=15_000)), "icao24"
    ) == ["low", "unknown"]


def test_unparseable_readings_count_as_present_and_nan_as_missing(spark):
    silver_df = cleaning.clean_payloads(
        snapshots(spark, payload(report(velocity="n/a", baro_altitude="?")))
    )
    assert values(silver_df, "velocity", "baro_altitude") == [(None, None)]
    assert cleaning.clean_states(
        archive(spark, report(velocity=NAN, baro_altitude=NAN))
    ).isEmpty()


def test_string_timestamps_compare_numerically(spark):
    body = payload(
        report(last_contact="9", velocity=1.0),
        report(last_contact="10.0", velocity="2"),
    )
    assert values(cleaning.clean_payloads(snapshots(spark, body)), "velocity") == [2.0]


def test_snapshots_are_cleaned_independently(spark):
    body = payload(report())
    assert values(
        cleaning.clean_payloads(snapshots(spark, body, body[:-5], body)), "snapshot_id"
    ) == [1, 3]


def test_payload_validation_returns_first_matching_verdict(spark):
    [full_state] = json.loads(payload(report()))["states"]
    expected_verdicts = {
        None: "not_json",
        '{"states": [[1]': "not_json",
        payload(report()) + "x": "not_json",
        "[]": "no_states",
        '{"time": 1}': "no_states",
        '{"states": []}': "no_states",
        json.dumps({"states": [full_state[:16]]}): "bad_shape",
        json.dumps({"states": [full_state, [*full_state, 0]]}): "bad_shape",
        json.dumps({"states": [full_state, None]}): "bad_shape",
        json.dumps({"states": [full_state, []]}, indent=2): "accepted",
    }
    validated_df = payloads.validate_payloads(snapshots(spark, *expected_verdicts))
    assert values(validated_df, "snapshot_id", "verdict") == list(
        enumerate(expected_verdicts.values(), 1)
    )


def _validate_body_in_python(body: str) -> tuple[str, int]:
    try:
        parsed = json.loads(body, parse_constant=int)
    except ValueError:
        return "not_json", 0
    states = parsed.get("states") if isinstance(parsed, dict) else None
    if not (states and isinstance(states, list)):
        return "no_states", 0
    has_valid_shape = (
        all(isinstance(state, list) for state in states) and max(map(len, states)) == 17
    )
    return "accepted" if has_valid_shape else "bad_shape", len(states)


def test_validation_of_fuzzed_payloads_matches_python_parser(spark):
    rng = random.Random(6)
    fuzz_tokens = [
        *'[]{},:"\\ \n\t\x00-+.e0/',
        "",
        "",
        "null",
        "NaN",
        "[]",
        "{}",
        '""',
        "],[",
        "},{",
        "]}",
        '"states":',
    ]

    def generate_fuzzed_payload() -> str:
        body = rng.choice(
            [
                payload(report(), report("é")),
                '{"states": [[1], 2], "time": {"a": [1]}}',
                "[{}]",
            ]
        )
        for _ in range(rng.randint(1, 3)):
            offset = rng.choice(
                [0, len(body), *(rng.randrange(len(body) + 1) for _ in range(4))]
            )
            body = (
                body[:offset]
                + rng.choice(fuzz_tokens)
                + body[offset + rng.choice([0, 0, 1, 5]) :]
            )
        return body

    bodies = [generate_fuzzed_payload() for _ in range(20_000)]
    validated_rows = values(
        payloads.validate_payloads(snapshots(spark, *bodies)),
        "payload",
        "verdict",
        "state_count",
    )
    assert [
        row for row in validated_rows if row[1:] != _validate_body_in_python(row[0])
    ] == []


def test_funnel_counts_each_report_under_first_failed_rule(spark):
    body = payload(
        report("a"),
        report("a"),
        report("b", velocity=None, baro_altitude=None, origin_country=None),
        report("c", origin_country="", velocity=999.0),
        report("d", velocity=999.0, time_position=0),
        report("e", time_position=0),
    )
    funnel_df = cleaning.build_cleaning_funnel(snapshots(spark, body, "{}"))
    assert values(funnel_df) == [
        (1, True, 6, 5, 1, 1, 1, 1, 1),
        (2, False, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_rejected_reports_keep_their_raw_fields(spark):
    reports_df = archive(
        spark, report(last_contact=0), report(velocity=999.0), report("b")
    )
    rejected_df = cleaning.rejected_reports(reports_df)
    assert rejected_df.columns == [*reports_df.columns, "reason", "newest_pos"]
    assert values(rejected_df, "pos", "callsign", "reason", "newest_pos") == [
        (0, "TST1    ", "duplicate", 1),
        (1, "TST1    ", "too_fast", None),
    ]


@pytest.mark.parametrize(
    "entry",
    ['{"a": 1, "a": {"}:": { }}}', "9" * 1200],
    ids=["repeated name", "long number"],
)
def test_unusual_valid_json_value_nulls_only_its_own_field(spark, entry):
    body = payload(
        report("a", velocity="ENTRY"), report("b", callsign='{":\\')
    ).replace('"ENTRY"', entry)
    snapshots_df = snapshots(spark, body)
    assert values(
        payloads.validate_payloads(snapshots_df), "verdict", "snapshot_time"
    ) == [("accepted", NOON_EPOCH)]
    assert values(payloads.count_states(snapshots_df), "state_count") == [2]
    silver_rows = values(
        cleaning.clean_payloads(snapshots_df), "icao24", "callsign", "velocity"
    )
    assert silver_rows == [("a", "TST1", None), ("b", '{":\\', 200.0)]


def test_deduplication_uses_subsecond_precision(spark):
    older, newer = (
        report(last_contact=NOON_EPOCH + fraction, velocity=fraction)
        for fraction in (0.2, 0.7)
    )
    assert values(
        cleaning.clean_payloads(snapshots(spark, payload(older, newer))), "velocity"
    ) == [0.7]
