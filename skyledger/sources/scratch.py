"""Scratch directories and intermediate results on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="skyledger-")).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path on shared storage."""
    return (
        f"{get_scratch_root(spark).rstrip('/')}/skyledger/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a job ends. Otherwise they accumulate until garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


class SavedCopy:
    """A DataFrame materialized as Parquet in a new directory and read back as ``rows``.

    Unlike caching, this truncates the lineage, survives executor loss and gives the planner accurate size
    statistics for join selection. As a context manager, it yields the DataFrame and deletes the copy on exit.
    The copy passed as ``replaces`` is deleted once this one is fully written.
    """

    def __init__(
        self,
        rows: DataFrame,
        parent: str | None = None,
        replaces: "SavedCopy | None" = None,
    ):
        self._spark = rows.sparkSession
        self._path = (
            f"{parent}/{uuid.uuid4().hex}"
            if parent
            else new_scratch_path(self._spark, "copy")
        )
        with _shuffle_cleanup_enabled(self._spark):
            rows.write.mode("errorifexists").parquet(self._path)
        self.rows = self._spark.read.schema(rows.schema).parquet(self._path)
        if replaces:
            replaces.discard()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *error: object) -> None:
        self.discard()

    @property
    def path(self) -> str:
        """The directory containing the copy."""
        return self._path

    def discard(self) -> None:
        """Delete the directory created by this instance."""
        fs, hadoop_path = files.get_fs_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context. Cached blocks are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
