"""Test data builders. All aircraft, countries and feeds are fictional."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas

NOW = datetime(2026, 3, 9, 18)
NOON = datetime(2026, 3, 9, 12)
NOON_EPOCH = int(NOON.replace(tzinfo=UTC).timestamp())

NAN = float("nan")
INF = float("inf")


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_parquet_files(directory: str) -> list[Path]:
    """List the Parquet files under a directory, failing if there are none. Every write produces new file names."""
    paths = sorted(Path(directory).rglob("*.parquet"))
    assert paths, f"no data in {directory}"
    return paths


def report(icao24: str | None = "aaa001", **changes: object) -> dict:
    """Build a valid report for a cruising aircraft at noon."""
    defaults = {
        "icao24": icao24,
        "callsign": "TST1    ",
        "origin_country": "Arland",
        "time_position": NOON_EPOCH,
        "last_contact": NOON_EPOCH,
        "longitude": 10.0,
        "latitude": 50.0,
        "baro_altitude": 10000.0,
        "on_ground": False,
        "velocity": 200.0,
        "true_track": 90.0,
        "vertical_rate": 0.0,
        "sensors": None,
        "geo_altitude": 10200.0,
        "squawk": "0123",
        "spi": False,
        "position_source": 0,
    }
    return {**defaults, **changes}


def payload(*reports: dict) -> str:
    """Build the JSON response body of a poll that returned ``reports``."""
    states = [[entry[name] for name in schemas.REPORT.names] for entry in reports]
    return json.dumps({"time": NOON_EPOCH, "states": states})


def snapshot(snapshot_id: int, body: str | None, **changes: object) -> dict:
    """Build a bronze row that landed shortly after noon."""
    landed_at = NOON + timedelta(seconds=snapshot_id)
    defaults = {
        "feed": "north",
        "file_name": f"flights_{landed_at:%Y%m%d%H%M%S}.json",
        "landed_at": landed_at,
    }
    return {"snapshot_id": snapshot_id, "payload": body, **defaults, **changes}


def snapshots(spark: SparkSession, *bodies: str | None) -> DataFrame:
    """Build a bronze DataFrame with sequential snapshot IDs starting at 1."""
    return make_dataframe(
        spark,
        schemas.BRONZE,
        [snapshot(snapshot_id, body) for snapshot_id, body in enumerate(bodies, 1)],
    )


def make_archive_rows(*reports: dict) -> list[dict]:
    """Build archive rows from reports, defaulting to snapshot 1 and the input order."""
    return [
        {"snapshot_id": 1, "pos": pos, "snapshot_time": NOON_EPOCH, **entry}
        for pos, entry in enumerate(reports)
    ]


def archive(spark: SparkSession, *reports: dict) -> DataFrame:
    """Build a DataFrame from :func:`make_archive_rows`."""
    return make_dataframe(spark, schemas.ARCHIVE, make_archive_rows(*reports))


def window(country: str | None = "Arland", flights: int = 1, **changes: object) -> dict:
    """Build a staging row for the noon window."""
    defaults = {
        "window_start": NOON,
        "avg_velocity": 200.0,
        "max_velocity": 250.0,
        "avg_altitude": 9000.0,
    }
    counts = {"total_flights": flights, "on_ground_count": 0}
    return {
        "origin_country": country,
        "load_time": NOON,
        **defaults,
        **counts,
        **changes,
    }


def staging(spark: SparkSession, *windows: dict) -> DataFrame:
    """Build a DataFrame of staging rows."""
    return make_dataframe(spark, schemas.STAGING, windows)


def line(batch_id: int, line_no: int = 1, **changes: object) -> dict:
    """Build a gold line with batch metadata for the noon window."""
    produced_at = NOON + timedelta(minutes=batch_id)
    metadata = {
        "batch_id": batch_id,
        "line_no": line_no,
        "produced_at": produced_at,
        "window_start": str(NOON),
    }
    return {**window(), **metadata, **changes}


def lines(spark: SparkSession, *gold_lines: dict) -> DataFrame:
    """Build a DataFrame of gold lines."""
    return make_dataframe(spark, schemas.GOLD_LINES, gold_lines)
