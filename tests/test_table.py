"""Tests for partition-level table writes and recovery from interrupted writes."""

import pytest
from pyspark.sql.functions import col, raise_error, when

from skyledger.schemas import INT, LONG, TEXT, schema
from skyledger.sources.scratch import SavedCopy, new_scratch_path, get_scratch_root
from skyledger.sources.table import Table, save_result
from tests.builders import list_parquet_files, make_dataframe, values

TABLE_SCHEMA = schema(part=INT, key=TEXT, version=LONG)


@pytest.fixture
def rows(spark):
    return lambda *records: make_dataframe(spark, TABLE_SCHEMA, records)


@pytest.fixture
def table(spark, tmp_path, rows):
    seeded_table = Table(spark, str(tmp_path / "table"), TABLE_SCHEMA, ["part"])
    seeded_table.append(rows((1, "a", 5), (1, "b", 5), (2, "c", 5)))
    return seeded_table


def test_upsert_keeps_highest_version_and_preserves_other_partitions(table, rows):
    original_files = list_parquet_files(f"{table.path}/part=2")
    table.upsert(
        rows((1, "a", 4), (1, "b", 6), (1, "b", 7), (3, "d", 1)),
        [1, 3],
        ["key"],
        ["version"],
    )
    assert values(table.read()) == [(1, "a", 5), (1, "b", 7), (2, "c", 5), (3, "d", 1)]
    assert list_parquet_files(f"{table.path}/part=2") == original_files


def test_append_new_skips_existing_keys(table, rows):
    table.append_new(rows((1, "a", 9), (1, "z", 9)), ["key"])
    assert values(table.read_partitions([1, 7])) == [
        (1, "a", 5),
        (1, "b", 5),
        (1, "z", 9),
    ]


def test_delete_can_empty_partition_and_keeps_rows_with_null_predicate(table):
    assert table.delete_where(when(col("key") != "a", True)) == 2
    assert values(table.read()) == [(1, "a", 5)]


def test_rewrite_drops_target_partitions_without_replacement_rows(table, rows):
    table.rewrite([1, 2], rows((2, "z", 1)))
    assert values(table.read()) == [(2, "z", 1)] and table.partitions() == ["2"]


def test_recovers_rows_after_interrupted_partition_swap(table, rows, monkeypatch):
    def truncate_then_fail(self, *args):
        self.truncate(1)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_swap", truncate_then_fail)
        table.upsert(rows((1, "a", 6)), [1], ["key"])
    assert values(table.read(), "key") == ["c"]

    table.upsert(rows((1, "a", 7)), [1], ["key"])
    table.recover()
    assert values(table.read()) == [(1, "a", 7), (1, "b", 5), (2, "c", 5)]


def test_task_failure_leaves_table_unchanged(table, rows):
    failing_df = (
        rows((1, "a", 6))
        .repartition(2)
        .withColumn("version", raise_error("key").cast("long"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.upsert(failing_df, [1], ["key"])
    table.recover()
    assert values(table.read(), "version") == [5, 5, 5]


def test_orphaned_files_from_killed_job_are_not_committed(table, rows):
    # Completed task output stays in this directory until the job commits.
    rows((1, "z", 1)).drop("part").write.parquet(
        f"{table.path}/_temporary/0/task_202603091200_0001_m_000000/part=1"
    )
    table.append_new(rows((1, "z", 1)), ["key"])
    assert values(table.read(), "key") == ["a", "b", "c", "z"]


def test_rejects_writes_to_directory_with_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path), TABLE_SCHEMA, ["part"]).overwrite(rows((1, "a", 1)))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        save_result(rows(), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_saved_copy_cleans_up_only_its_own_directory(tmp_path, rows):
    (tmp_path / "notes.txt").write_text("keep")
    with SavedCopy(rows((1, "a", 1)), str(tmp_path)) as saved_df:
        assert values(saved_df) == [(1, "a", 1)]
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_scratch_paths_are_unique_and_under_scratch_root(spark):
    paths = {new_scratch_path(spark, "work") for _ in range(2)}
    assert len(paths) == 2 and all(
        path.startswith(get_scratch_root(spark)) for path in paths
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(spark)
