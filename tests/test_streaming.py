"""Tests that streaming jobs match their batch results across micro-batches, out-of-order input and restarts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger import schemas
from skyledger.queries import definitions
from skyledger.sources.change_log import ChangeLog
from skyledger.sources.datasets import read_dataset, stream_dataset
from skyledger.streaming.aircraft import (
    ContactSessionStream,
    LastPositionStream,
    PositionDeduplicationStream,
    GroundEventStream,
)
from skyledger.streaming.job import StreamJob
from skyledger.streaming.loading import MedallionStream
from skyledger.streaming.monitoring import FeedStatusStream, GateAlertStream
from skyledger.streaming.traffic import RollingActivity, WindowTraffic
from tests.builders import (
    make_archive_rows,
    make_arrow_table,
    list_parquet_files,
    make_dataframe,
    report,
    values,
)
from tests.comparing import assert_same_rows, run_duckdb
from tests.odd_data import FIRST_POLL_TIME


def _split_in_half(rows: pa.Table) -> list[pa.Table]:
    return [rows[: len(rows) // 2], rows[len(rows) // 2 :]]


def _split_in_poll_order(rows: pa.Table) -> list[pa.Table]:
    ids = sorted(set(rows["snapshot_id"].to_pylist()))
    midpoint = len(ids) // 2
    id_batches = ids[:midpoint], ids[midpoint : midpoint + 9], ids[midpoint + 9 :]
    return [
        rows.filter(pc.field("snapshot_id").isin(id_batch)) for id_batch in id_batches
    ]


def _split_with_late_polls(rows: pa.Table) -> list[pa.Table]:
    first_batch, middle_batch, last_batch = _split_in_poll_order(rows)
    return [pa.concat_tables([first_batch, last_batch]), middle_batch]


@dataclass(frozen=True)
class StreamTestCase:
    job: Callable[..., StreamJob]
    dataset: str
    split: Callable[[pa.Table], list[pa.Table]]
    open_columns: tuple[str, ...] = ()


STREAM_TEST_CASES = {
    "stream_gate_alerts": StreamTestCase(
        GateAlertStream, "bronze_snapshots", _split_in_half
    ),
    "stream_feed_freshness": StreamTestCase(
        FeedStatusStream, "bronze_snapshots", _split_in_half
    ),
    "stream_report_dedup": StreamTestCase(
        PositionDeduplicationStream,
        "state_vectors",
        _split_in_half,
        ("snapshot_id", "pos", "latitude", "longitude"),
    ),
    "stream_window_metrics": StreamTestCase(
        WindowTraffic, "state_vectors", _split_with_late_polls
    ),
    "stream_rolling_activity": StreamTestCase(
        RollingActivity, "state_vectors", _split_with_late_polls
    ),
    "stream_last_position": StreamTestCase(
        LastPositionStream, "state_vectors", _split_in_half
    ),
    "stream_contact_sessions": StreamTestCase(
        ContactSessionStream, "state_vectors", _split_in_half
    ),
    "stream_takeoffs_landings": StreamTestCase(
        GroundEventStream, "state_vectors", _split_in_poll_order
    ),
}


@pytest.fixture
def run_interrupted(spark, odd_dir, tmp_path):
    """Run a job in batches and verify its result, injecting one failure between a batch's write and commit."""

    def run(query_name: str, case: StreamTestCase) -> StreamJob:
        landing_dir = tmp_path / f"{case.dataset}.parquet"
        landing_dir.mkdir()
        stream_df = stream_dataset(spark, str(tmp_path), case.dataset)
        create_job = partial(case.job, spark, str(tmp_path / "job"))
        for batch_index, batch in enumerate(
            case.split(pq.read_table(Path(odd_dir, landing_dir.name)))
        ):
            pq.write_table(batch, landing_dir / f"{batch_index}.parquet")
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="power cut"):
                    _inject_failure(create_job()).catch_up(stream_df)
            result_df = create_job().catch_up(stream_df).drop(*case.open_columns)
        assert_same_rows(
            result_df,
            run_duckdb(definitions.render_sql(query_name), odd_dir).select(
                result_df.columns
            ),
        )
        return create_job()

    return run


def _inject_failure(job: StreamJob) -> StreamJob:
    original_apply = job.apply

    def apply_then_fail(batch, epoch):
        original_apply(batch, epoch)
        raise OSError("power cut")

    job.apply = apply_then_fail
    return job


@pytest.mark.parametrize("name", STREAM_TEST_CASES)
def test_stream_matches_reference_sql(run_interrupted, name):
    run_interrupted(name, STREAM_TEST_CASES[name])


def test_stream_without_input_returns_empty_result(spark, tmp_path):
    (tmp_path / "bronze_snapshots.parquet").mkdir()
    stream_df = stream_dataset(spark, str(tmp_path), "bronze_snapshots")
    assert MedallionStream(spark, str(tmp_path / "job")).catch_up(stream_df).isEmpty()


def test_medallion_stream_ingests_each_payload_exactly_once(
    run_interrupted, spark, odd_dir
):
    create_job_without_expiry = partial(MedallionStream, clock=lambda: FIRST_POLL_TIME)
    job = run_interrupted(
        "medallion_stream",
        StreamTestCase(
            create_job_without_expiry,
            "bronze_snapshots",
            _split_in_half,
            ("load_time",),
        ),
    )
    source_df = read_dataset(spark, odd_dir, "bronze_snapshots")
    assert_same_rows(job.lake.bronze.read().select(source_df.columns), source_df)
    expected_silver = run_duckdb(definitions.render_sql("silver_transform"), odd_dir)
    assert_same_rows(job.lake.silver.read().drop("ingest_date"), expected_silver)


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (LastPositionStream, "positions"),
        (GroundEventStream, "states"),
        (WindowTraffic, "sightings"),
    ],
)
def test_single_aircraft_update_appends_one_state_row_without_rewriting_files(
    spark, tmp_path, job, folder
):
    (tmp_path / "state_vectors.parquet").mkdir()
    state_files = []
    for i, reports in enumerate(
        [[report(f"a{n}") for n in range(30)], [report("a3", snapshot_id=2)] * 5]
    ):
        pq.write_table(
            make_arrow_table(schemas.ARCHIVE, make_archive_rows(*reports)),
            tmp_path / f"state_vectors.parquet/{i}",
        )
        job(spark, f"{tmp_path}/job").catch_up(
            stream_dataset(spark, str(tmp_path), "state_vectors")
        )
        state_files.append(set(list_parquet_files(f"{tmp_path}/job/{folder}")))
    assert state_files[0] < state_files[1]
    assert (
        sum(pq.read_metadata(file).num_rows for file in state_files[1] - state_files[0])
        == 1
    )


def test_change_log_compacts_and_epoch_replay_is_idempotent(spark, tmp_path):
    log_schema = schemas.schema(key=schemas.TEXT, value=schemas.LONG)
    log = ChangeLog(spark, str(tmp_path), log_schema, ["key"], max_epochs=2)
    for epoch, keys in [(0, "ab"), (1, "bc"), (2, "c"), (2, "c"), (3, "")]:
        log.write(
            make_dataframe(spark, log_schema, [(key, epoch) for key in keys]), epoch
        )
        assert len(log.table.partitions()) <= 2
    assert values(log.read()) == [("a", 0), ("b", 1), ("c", 2)]
