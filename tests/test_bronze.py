"""Tests for fetching, landing and retention. All URLs and bodies are synthetic, and no network is used."""

import os
import random

import pyarrow.parquet as pq
import pytest
from skyledger.sources import fetch
from tests.builders import NOW, payload, report, snapshots, values


@pytest.fixture
def addresses(tmp_path) -> dict[str, str]:
    bodies = {"good": ' {"é": 1}\n'.encode(), "cut": b'{"a":', "binary": b'"\xff"'}
    for feed, body in bodies.items():
        (tmp_path / feed).write_bytes(body)
    return {feed: (tmp_path / feed).as_uri() for feed in [*bodies, "absent"]}


def test_fetch_failures_are_isolated_per_feed(spark, addresses):
    assert values(
        fetch.poll(spark, addresses, NOW, schemes=["file"]), "feed", "status", "payload"
    ) == [
        ("absent", "unreachable", None),
        ("binary", "not_json", None),
        ("cut", "not_json", None),
        ("good", "ok", ' {"é": 1}\n'),
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"schemes": ["file"], "timeout": 0}],
    ids=["other scheme", "too slow"],
)
def test_disallowed_scheme_or_timeout_marks_feed_unreachable(spark, addresses, options):
    assert set(values(fetch.poll(spark, addresses, NOW, **options), "status")) == {
        "unreachable"
    }


def test_unresponsive_source_times_out_without_blocking_others(
    spark, addresses, tmp_path
):
    os.mkfifo(tmp_path / "stalled")
    sources = {"good": addresses["good"], "stalled": (tmp_path / "stalled").as_uri()}
    fetched_df = fetch.poll(spark, sources, NOW, schemes=["file"], timeout=1)
    assert values(fetched_df, "feed", "status") == [
        ("good", "ok"),
        ("stalled", "unreachable"),
    ]
