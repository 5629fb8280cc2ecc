"""Tests for the analytics views, dashboard and country search."""

import json
from datetime import timedelta

import pytest

from skyledger import schemas
from skyledger.operators import dashboard, search, views
from tests.builders import NAN, NOON, NOW, make_dataframe, staging, values, window

LAST_NIGHT = NOW - timedelta(hours=20)


def index_of(df):
    return dashboard.build_country_index(
        views.get_today_summary(df, NOW), views.rolling_24h_activity(df, NOW)
    )


def test_daily_means_are_not_weighted_by_flights(spark):
    staging_df = staging(
        spark,
        window(flights=9, avg_velocity=100.0),
        window(flights=1, window_start=NOW),
    )
    assert values(
        views.country_daily_summary(staging_df), "total_flights", "avg_velocity"
    ) == [(10, 150.0)]


def test_ties_at_cutoff_are_kept_by_rank_filter_but_not_by_row_limit(spark):
    today_df = views.get_today_summary(
        staging(spark, *map(window, "ABCD", [5, 2, 2, 1])), NOW
    )
    assert values(today_df, "rank_by_volume") == [1, 2, 2, 4]
    assert values(views.filter_top_ranked(today_df, 2), "origin_country") == [
        "A",
        "B",
        "C",
    ]
    assert values(views.get_busiest_countries(today_df, 2), "origin_country") == [
        "A",
        "B",
    ]


def test_rolling_24h_window_has_inclusive_start_and_no_upper_bound(spark):
    ages = {
        "too old": timedelta(hours=24, minutes=5),
        "oldest": timedelta(hours=24),
        "future": timedelta(days=-9),
    }
    staging_df = staging(
        spark, *(window(name, window_start=NOW - age) for name, age in ages.items())
    )
    assert values(views.rolling_24h_activity(staging_df, NOW), "origin_country") == [
        "future",
        "oldest",
    ]


@pytest.mark.parametrize(("minutes", "is_stale"), [(40, False), (40.001, True)])
def test_load_is_stale_after_forty_minutes(spark, minutes, is_stale):
    rolling_df = views.rolling_24h_activity(
        staging(spark, window(load_time=NOW - timedelta(minutes=minutes))), NOW
    )
    assert views.check_load_freshness(rolling_df, NOW).first()["is_stale"] is is_stale


def test_index_json_round_trips_and_escapes_closing_script_tags(spark):
    # Synthetic country name that attempts script injection.
    malicious_name = '</script>"\\ é'
    staging_df = staging(
        spark,
        window(malicious_name, 3, avg_altitude=NAN),
        window(
            "Nightland",
            2,
            window_start=LAST_NIGHT,
            avg_velocity=None,
            load_time=NOON.replace(microsecond=500),
        ),
    )
    entries = [
        text
        for (text,) in index_of(staging_df).select(dashboard.entry_json()).collect()
    ]
    assert not any("</" in text for text in entries)
    assert json.loads(entries[0]) | json.loads(entries[1]) == {
        malicious_name: {
            "total_flights_today": 3,
            "avg_velocity_today": 200.0,
            "peak_velocity_today": 250.0,
            "avg_altitude_today": None,
            "on_ground_today": 0,
            "rank_today": 1,
            "flights_last_24h": 3,
            "avg_velocity_last_24h": 200.0,
            "last_loaded_at": "2026-03-09 12:00:00",
        },
        "Nightland": {
            "flights_last_24h": 2,
            "avg_velocity_last_24h": None,
            "last_loaded_at": "2026-03-09 12:00:00.000500",
        },
    }


def test_search_prefers_exact_match_then_highest_volume_today(spark):
    long_name = "United Isles of " + "o" * 50_000
    staging_df = staging(
        spark,
        window("Arland", 1),
        window("Arlandia", 5),
        window("Arlow", 99, window_start=LAST_NIGHT),
        window("United Isles of Ébor", 9),
        window(long_name, 1),
    )
    expected = {
        " ARLAND\t": ("exact", "Arland"),
        "arl": ("prefix", "Arlandia"),
        "arlo": ("prefix", "Arlow"),
        "united isles of": ("prefix", "United Isles of Ébor"),
        "united isles of o": ("prefix", long_name),
        "united isles of e": ("no_data", None),
        "ar%": ("no_data", None),
        " ": ("blank", None),
        None: ("blank", None),
    }
    searches_df = make_dataframe(
        spark, schemas.SEARCHES, [(i, NOW, text) for i, text in enumerate(expected)]
    )
    actual = values(
        search.match_searches_to_countries(searches_df, index_of(staging_df)),
        "search_id",
        "outcome",
        "origin_country",
    )
    assert [row[1:] for row in actual] == list(expected.values())
