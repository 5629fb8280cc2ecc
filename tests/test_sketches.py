"""Tests that sketch estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from skyledger.operators import sketches
from skyledger.queries import definitions, estimates
from tests.builders import NOON_EPOCH, values
from tests.comparing import run_duckdb

NAMED_REPORTS_SQL = f"({definitions.render_sql('named_reports')})"
POLL_TIME_SQL = definitions.render_sql("moment", "snapshot_time")


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def exact(sql: str, folder: str) -> list[tuple]:
    return sorted(zip(*run_duckdb(sql, folder).to_pydict().values()))


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_aircraft(spark, folder):
    sql = f"""
        SELECT ({POLL_TIME_SQL})::DATE, origin_country, count(*), count(DISTINCT icao24)
        FROM {NAMED_REPORTS_SQL} WHERE icao24 IS NOT NULL GROUP BY ALL
    """
    expected = [
        (*key, about(aircraft_count)) for *key, aircraft_count in exact(sql, folder)
    ]
    assert values(estimates.approx_distinct_aircraft(spark, folder)) == expected


def test_rolling_aircraft(spark, folder):
    sql = f"""
        WITH seen AS (SELECT date_trunc('hour', {POLL_TIME_SQL}) AS polled, icao24 FROM state_vectors WHERE icao24 NOT NULL)
        SELECT own, count(*), count(DISTINCT icao24) FILTER (polled = own), count(DISTINCT icao24)
        FROM (SELECT DISTINCT polled AS own FROM seen) JOIN seen ON polled BETWEEN own - INTERVAL 23 HOUR AND own
        GROUP BY own
    """
    expected = [
        (*key, about(count_1h), about(count_24h))
        for *key, count_1h, count_24h in exact(sql, folder)
    ]
    assert values(estimates.approx_rolling_aircraft(spark, folder)) == expected


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    reports = spark.range(600_000).selectExpr(
        "hex(id % 400000) AS icao24", f"{NOON_EPOCH} + id div 300000 * 3600 AS t"
    )
    hourly_df = sketches.build_hourly_aircraft_sketches(
        reports.withColumnRenamed("t", "snapshot_time")
    )
    assert max(map(len, values(hourly_df, "aircraft"))) < 17_000
    assert values(sketches.estimate_rolling_aircraft(hourly_df), "aircraft_24h") == [
        about(300_000),
        about(400_000),
    ]


def test_velocity_quantiles(spark, folder):
    sql = f"""
        SELECT origin_country, list(velocity ORDER BY velocity)
        FROM {NAMED_REPORTS_SQL} WHERE on_ground IS NOT TRUE AND velocity BETWEEN 0 AND 350 GROUP BY ALL
    """
    actual = values(estimates.approx_velocity_quantiles(spark, folder))
    for (country, count, *quantiles), (expected_country, speeds) in zip(
        actual, exact(sql, folder), strict=True
    ):
        assert (country, count) == (expected_country, len(speeds))
        assert quantiles == sorted(quantiles)
        for probability, speed in zip(sketches.VELOCITY_QUANTILES.values(), quantiles):
            ranks = range(
                bisect_left(speeds, speed) + 1, bisect_right(speeds, speed) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def assert_frequent_items(
    actual: list[tuple], counts: dict[str, int], total: int
) -> None:
    assert {name for name, count in counts.items() if count >= 0.0002 * total} <= {
        name for name, *_ in actual
    }
    for name, estimate, total_reports in actual:
        assert counts[name] >= 0.0001 * total
        assert (estimate, total_reports) == (
            pytest.approx(counts[name], abs=0.0001 * total),
            total,
        )


def test_frequent_callsigns(spark, folder):
    callsign = definitions.render_sql("normalized", "callsign")
    counts = dict(
        exact(
            f"SELECT {callsign} AS c, count(*) FROM state_vectors WHERE c IS NOT NULL GROUP BY c",
            folder,
        )
    )
    assert_frequent_items(
        values(estimates.approx_frequent_callsigns(spark, folder)),
        counts,
        sum(counts.values()),
    )


def test_finds_callsigns_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    callsign = "CASE WHEN id % 100 = 1 THEN 'F' || id % 5000 WHEN id % 2 = 0 THEN 'HOT' ELSE 'R' || id END AS callsign"
    counts = {"HOT": 500_000, **{f"F{i}": 200 for i in range(1, 5000, 100)}}
    assert_frequent_items(
        values(
            sketches.find_frequent_callsigns(spark.range(10**6).selectExpr(callsign))
        ),
        counts,
        10**6,
    )
