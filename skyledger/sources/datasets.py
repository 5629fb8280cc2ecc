"""Readers for the input datasets. Each is a Parquet file or directory named ``<name>.parquet`` in the data directory."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.functions.columns import ColumnOrName
from skyledger.sources import files

DATASETS = {
    "bronze_snapshots": schemas.BRONZE,
    "state_vectors": schemas.ARCHIVE,
    "silver_files": schemas.SILVER_FILES,
    "silver_states": schemas.SILVER,
    "gold_batches": schemas.GOLD_LINES,
    "staging_metrics": schemas.STAGING,
    "country_searches": schemas.SEARCHES,
}

# Approximate micro-batch size when processing a backlog of payloads.
BYTES_PER_BATCH = 64 * 1024**3

_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema. Raises if the dataset does not exist."""
    return spark.read.schema(DATASETS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read a dataset as a stream that picks up newly added files."""
    if not files.exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"no dataset {name} in {data_dir}")
    reader = spark.readStream.schema(DATASETS[name])
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{files.escape_glob(str(data_dir))}/{{{name}.parquet}}")


def repartition_snapshots(
    snapshots_df: DataFrame,
    like: DataFrame | None = None,
    by: ColumnOrName = "snapshot_id",
) -> DataFrame:
    """Repartition snapshots across all cores before parsing, if the input is only a few small files.

    Parquet splits only at row group boundaries, so such files would leave most cores idle. Large inputs already
    have enough splits and are not shuffled. For a stream, pass a batch read of its current files as ``like``.
    """
    spark = snapshots_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    paths = files.list_input_uris(snapshots_df if like is None else like)
    sizes = (files.size_in_bytes(spark, unquote(path)) for path in paths)
    is_small = (
        0 < len(paths) <= num_cores // 2 and sum(sizes) < num_cores * _ROW_GROUP_BYTES
    )
    return snapshots_df.repartition(num_cores, by) if is_small else snapshots_df


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze snapshots, repartitioned if needed for parallel parsing."""
    return repartition_snapshots(read_dataset(spark, data_dir, "bronze_snapshots"))


def stream_payloads(
    spark: SparkSession, data_dir: str, by: ColumnOrName = "snapshot_id"
) -> DataFrame:
    """Streaming version of :func:`read_payloads`."""
    static_df = read_dataset(spark, data_dir, "bronze_snapshots")
    return repartition_snapshots(
        stream_dataset(spark, data_dir, "bronze_snapshots", BYTES_PER_BATCH),
        like=static_df,
        by=by,
    )
