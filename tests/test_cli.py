"""End-to-end CLI tests, from input files to query results. The feeds are synthetic, and no network is used."""

import pytest

from skyledger.cli import main
from tests.builders import NOW, list_parquet_files, payload, report, values

AS_OF_ARGS = ["--as-of", NOW.isoformat()]


@pytest.fixture
def landed(tmp_path):
    path = tmp_path / "landing" / "north" / "flights_20260309120000.json"
    path.parent.mkdir(parents=True)
    path.write_text(payload(report("a"), report("b", velocity=300.0)))
    return path


def test_runs_query_by_name(spark, tiny_dir, tmp_path):
    main(
        [
            "query",
            "top_countries_today",
            tiny_dir,
            "--output",
            str(tmp_path / "top"),
            *AS_OF_ARGS,
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 5


def test_streaming_query_resumes_from_existing_store(spark, tiny_dir, tmp_path):
    command = ["query", "stream_last_position", tiny_dir, "--store", str(tmp_path)]
    main(command)
    first_run_files = list_parquet_files(tmp_path)
    main(command)
    assert list_parquet_files(tmp_path) == first_run_files


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "Name the five countries with most traffic today." in capsys.readouterr().out
