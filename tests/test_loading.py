"""Tests for the staging table, its SQL views, the materialized daily summary, the warehouse and CSV exports."""

from datetime import timedelta

import pytest

from skyledger import schemas
from skyledger.operators import views
from skyledger.plans.staging import StagingTable
from skyledger.sources.daily_csv import DailyCsv
from skyledger.sources.warehouse import embedded_warehouse
from tests.builders import (
    INF,
    NOON,
    NOW,
    make_dataframe,
    report,
    staging,
    values,
    window,
)
from tests.odd_data import write_datasets

LAST_MONTH = NOON - timedelta(days=30)


def test_catalog_name_conflict_raises(spark, tmp_path):
    StagingTable(spark, str(tmp_path / "one")).serve(name="contested")
    with pytest.raises(ValueError, match="already names a table"):
        StagingTable(spark, str(tmp_path / "other")).serve(name="contested")


def test_warehouse_views_match_spark_views(spark):
    next_window_start = NOON + timedelta(minutes=5)
    tie_rows = [
        window(avg_velocity=0.12),
        window(window_start=next_window_start, avg_velocity=0.13, max_velocity=INF),
        window("B", 2),
    ]
    staging_df = staging(
        spark,
        *tie_rows,
        window("C", avg_velocity=-1.015, avg_altitude=None),
        window(window_start=LAST_MONTH)
    )
    with embedded_warehouse(spark) as warehouse:
        warehouse.create_if_absent()
        warehouse.upsert(staging_df)
        for as_of in (LAST_MONTH, NOW):
            warehouse.serve_views(as_of)
        expected_views = views.country_daily_summary(
            staging_df
        ), views.rolling_24h_activity(staging_df, NOW)
        for actual_df, expected_df in zip(warehouse.read_views(), expected_views):
            assert actual_df.columns == expected_df.columns and values(
                actual_df
            ) == values(expected_df)


def test_upsert_deduplicates_rows_from_retried_task(spark, monkeypatch):
    staging_df = staging(spark, window("Arland"), window("Ébor"))
    original_jdbc = type(staging_df.write).jdbc
    monkeypatch.setattr(
        type(staging_df.write),
        "jdbc",
        lambda *args: [original_jdbc(*args) for _ in range(2)],
    )
    with embedded_warehouse(spark) as warehouse:
        warehouse.create_if_absent()
        warehouse.upsert(staging_df)
        assert values(warehouse.read()) == values(staging_df)


def test_later_run_overwrites_only_its_own_daily_csv_partition(spark, tmp_path):
    export = DailyCsv(
        spark,
        str(tmp_path / "csv"),
        schemas.select_fields(schemas.SILVER, "icao24", "callsign"),
    )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        export.read()

    def export_snapshot(snapshot_id: int, feed: str, *reports: dict) -> None:
        silver_df = make_dataframe(
            spark,
            schemas.SILVER,
            [{"snapshot_id": snapshot_id, **entry} for entry in reports],
        )
        export.write(
            make_dataframe(spark, schemas.SILVER_FILES, [(snapshot_id, feed, NOON)]),
            silver_df,
        )

    special_char_callsign = ' a,"b"\\\r\n'
    export_snapshot(1, "north", report("old"))
    export_snapshot(2, "North", report("007", callsign=special_char_callsign))
    export_snapshot(3, "north", report("new", callsign=""))
    assert values(export.read(), "feed", "icao24", "callsign") == [
        ("North", "007", special_char_callsign),
        ("north", "new", None),
    ]
    export_snapshot(4, "north")
    assert values(export.read(), "feed") == ["North"]
    [file] = (tmp_path / "csv").glob("*/feed_folder=[0-9a-f]*/*.csv")
    assert file.read_text().startswith("feed,icao24,callsign\n")
