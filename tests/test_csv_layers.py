"""Tests for exporting layers to CSV and reading them into the quality gate and loader. All rows are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger import schemas
from skyledger.cli import main
from skyledger.operators.gate import QualityError
from skyledger.plans.layers import validate_silver_files
from skyledger.sources.daily_csv import GOLD_EXPORT, SILVER_EXPORT, DailyCsv, open_csv
from skyledger.sources.table import save_result
from tests.builders import NOON, make_dataframe, payload, report, values
from tests.measuring import work_of


def test_older_run_does_not_overwrite_newer_run_even_if_newer_is_empty(spark, tmp_path):
    export = DailyCsv(spark, str(tmp_path), SILVER_EXPORT)

    def export_and_read(snapshot_id: int, *aircraft_ids: str) -> list[str]:
        silver_df = make_dataframe(
            spark,
            schemas.SILVER,
            [report(icao24, snapshot_id=snapshot_id) for icao24 in aircraft_ids],
        )
        export.write(
            make_dataframe(spark, schemas.SILVER_FILES, [(snapshot_id, "north", NOON)]),
            silver_df,
        )
        return values(export.read(), "icao24")

    assert [
        export_and_read(9, "nine"),
        export_and_read(2, "two"),
        export_and_read(10),
        export_and_read(9, "nine"),
    ] == [["nine"], ["nine"], [], []]


def test_export_scans_runs_and_rows_once(spark, tmp_path):
    runs_read = spark.sparkContext.accumulator(0)

    def build_and_count_run(snapshot_id: int) -> tuple:
        runs_read.add(1)
        return snapshot_id, "north", NOON

    runs_schema = schemas.select_fields(
        schemas.SILVER_FILES, "snapshot_id", "feed", "written_at"
    )
    runs_df = spark.createDataFrame(
        spark.sparkContext.parallelize(range(100), 2).map(build_and_count_run),
        runs_schema,
    )
    silver_df = spark.range(10_000).select(
        (col("id") % 100).alias("snapshot_id"), F.hex("id").alias("icao24")
    )
    stored_df = save_result(silver_df, f"{tmp_path}/rows")
    export = DailyCsv(
        spark, f"{tmp_path}/csv", schemas.select_fields(schemas.SILVER, "icao24")
    )
    with work_of(spark) as metrics:
        export.write(runs_df, stored_df)
    assert (runs_read.value, metrics.rows_read // 10_000) == (100, 1)
    assert values(export.read(), "icao24") == values(
        stored_df.filter("snapshot_id = 99"), "icao24"
    )


def test_export_handles_null_duplicate_and_empty_runs(spark, tmp_path):
    run_keys = [
        (1, "north"),
        (1, "north"),
        (1, "south"),
        (None, "north"),
        (None, "east"),
        (2, "west"),
        (3, "blank"),
    ]
    runs_df = make_dataframe(
        spark, schemas.SILVER_FILES, [(*run_key, NOON) for run_key in run_keys]
    )
    silver_df = make_dataframe(
        spark,
        "snapshot_id long, icao24 string",
        [(1, "a"), (1, "a"), (None, "b"), (3, None), (3, "")],
    )
    export = DailyCsv(
        spark, str(tmp_path), schemas.select_fields(schemas.SILVER, "icao24")
    )
    for batch_df in (runs_df, runs_df.limit(0)):
        export.write(batch_df, silver_df)
        assert values(export.read(), "feed", "icao24") == sorted(
            [("blank", None), ("north", "a"), ("south", "a")] * 2
        )
    [file] = tmp_path.glob("*/feed_folder=west/*.csv")
    assert file.read_text() == "feed,icao24\n"


def test_each_file_is_validated_using_its_own_header(spark, tmp_path):
    feed_dir = tmp_path / "north"
    feed_dir.mkdir()
    reordered_header = "on_ground,velocity,note,origin_country,time_position,icao24"
    (feed_dir / "a.csv").write_text(f'{reordered_header}\nTrue,1.5,,"A,\nB",7,007\n')
    (feed_dir / "b.csv").write_text(
        "icao24,origin_country,on_ground,time_position\r\nabc,C,false,8\r\n"
    )
    silver_source = open_csv(spark, str(feed_dir))
    output = validate_silver_files(
        silver_source.silver_files(),
        silver_source.silver_rows(),
        str(tmp_path / "gated"),
    )
    assert values(output.report, "verdict", "missing_columns") == [
        ("missing_columns", ["velocity"]),
        ("passed", []),
    ]
    columns = ("icao24", "origin_country", "time_position", "on_ground", "velocity")
    assert values(output.released, *columns) == [("007", "A,\nB", 7, True, 1.5)]
    with pytest.raises(QualityError, match="lacks the columns .'velocity'."):
        main(["gate-csv", str(tmp_path / "lake"), str(feed_dir), "--strict"])
