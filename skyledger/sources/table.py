"""Partitioned file-based tables, updated using Spark's partition overwrite.

Updates read and rewrite only the affected partitions. Concurrent writers are not supported.
"""

import json
import secrets
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count,
    count_if,
    desc_nulls_last,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from skyledger.functions.text import sql_string_literal
from skyledger.operators.grouping import first_per_key
from skyledger.sources import files
from skyledger.sources.scratch import SavedCopy, cached

# Spark's readers skip names that start with an underscore.
_TABLE_MARKER = "_skyledger_table"
_PENDING_DIR = "_pending"
_READY_MARKER = "_ready.json"

# Hadoop commits all task output found under a job's attempt ID, which is always 0 in Spark.
# Each write needs a unique ID, or it would also commit leftover output from a killed job.
_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


class WriteLayout(Enum):
    """How rows are distributed across output files."""

    BALANCED = auto()
    """Rebalance into evenly sized files; large partitions are split across tasks."""
    UNSHUFFLED = auto()
    """Write without a shuffle. Intended for large layers whose input is already grouped by date."""
    SCATTERED = auto()
    """Distribute many small partitions across all cores; large partitions keep their input splits."""
    ONE_FILE = auto()
    """Distribute partitions of bounded size across all cores, writing one file per partition."""


def _to_partition_tuple(partition: object) -> tuple:
    return tuple(partition) if isinstance(partition, tuple | list) else (partition,)


@dataclass(frozen=True)
class Table:
    """A file-based table with a declared schema that includes the partition columns.

    A partition is identified by a value of the first partition column, or a tuple of values of the leading ones:
    dates, numbers or simple strings. ``sort_by`` sorts rows within each file so that range filters skip row groups.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()
    layout: WriteLayout = WriteLayout.BALANCED
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return files.exists(self.spark, self.path)

    def create(self) -> None:
        """Create an empty table if it does not exist.

        Rejects a non-empty directory without a table marker, so that a wrong path cannot cause data loss.
        """
        marker_path = f"{self.path}/{_TABLE_MARKER}"
        if files.exists(self.spark, marker_path):
            return
        if files.count_children(self.spark, self.path):
            raise FileExistsError(
                f"{self.path} holds files that are not a skyledger table"
            )
        files.write_text(self.spark, marker_path, "")

    def read(self) -> DataFrame:
        """Read the whole table. Raises if it does not exist."""
        return self._reader().load(self.path).selectExpr(*self.schema.names)

    def read_partitions(self, partitions: Collection) -> DataFrame:
        """Read the given partitions without listing the others. Missing partitions are ignored."""
        paths = [self._folder(value) for value in self.stored_among(partitions)]
        if not paths:
            null_columns = (
                lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        return (
            self._reader()
            .option("basePath", self.path)
            .load(paths)
            .selectExpr(*self.schema.names)
        )

    def partitions(self) -> list[str]:
        """Return the existing values of the first partition column, as strings."""
        prefix = f"{self.partition_by[0]}="
        return [
            name.removeprefix(prefix)
            for name in files.list_children(self.spark, self.path)
            if name.startswith(prefix)
        ]

    def stored_among(self, partitions: Collection) -> list:
        """Return the subset of ``partitions`` that exist in the table."""
        return [
            value
            for value in partitions
            if files.exists(self.spark, self._folder(value))
        ]

    def partitions_of(self, df: DataFrame, agg_expr: Column | None = None) -> dict:
        """Map each top-level partition value in ``df`` to its ``agg_expr`` result (row count by default)."""
        return dict(
            df.groupBy(self.partition_by[0])
            .agg(count("*") if agg_expr is None else agg_expr)
            .collect()
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._write(self._arrange(df), "append")

    def append_new(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only rows whose key is not already in their partition, making retries idempotent.

        The first key column should be the table's sort column, since existing rows are filtered to its range in ``df``.
        """
        is_empty = files.count_children(self.spark, self.path) <= 1
        if is_empty:
            self.append(df)
            return
        with cached(df):
            partitions, min_key, max_key = df.agg(
                collect_set(self.partition_by[0]),
                F.min(key_cols[0]),
                F.max(key_cols[0]),
            ).first()
            existing_df = self.read_partitions(partitions).filter(
                col(key_cols[0]).between(min_key, max_key)
            )
            self.append(df.join(existing_df, list(key_cols), "left_anti"))

    def overwrite(self, df: DataFrame, partitions: Collection = ()) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others listed in ``partitions``."""
        self._swap(self._arrange(df), partitions)

    def upsert(
        self,
        df: DataFrame,
        partitions: Collection,
        key_cols: Sequence[str],
        version: Sequence[str] = (),
    ) -> None:
        """Insert rows, replacing existing rows with the same key. The operation is idempotent.

        The key must determine the partition, and ``partitions`` must cover every row in ``df``. With
        ``version`` columns, duplicate keys are allowed: the highest version across incoming and
        existing rows is kept, so late-arriving stale data has no effect.
        """
        self.recover()
        df = df.to(self.schema)
        version_order = [desc_nulls_last(name) for name in version]
        if existing_partitions := self.stored_among(partitions):
            existing_df = self.read_partitions(existing_partitions).withColumn(
                "_is_stored", lit(True)
            )
            combined_df = existing_df.union(df.withColumn("_is_stored", lit(False)))
            self.rewrite(
                existing_partitions,
                first_per_key(combined_df, key_cols, [*version_order, "_is_stored"]),
            )
        else:
            self.overwrite(
                first_per_key(df, key_cols, version_order) if version else df
            )

    def delete_where(
        self, condition: Column, partitions: Collection | None = None
    ) -> int:
        """Delete rows matching ``condition`` from ``partitions`` (all by default) and return the deleted row count.

        Fully matching partitions are dropped. Only partially matching partitions are rewritten.
        """
        self.recover()
        df = self.read() if partitions is None else self.read_partitions(partitions)
        should_delete = condition.eqNullSafe(True)
        stats = (
            df.groupBy(struct(*self.partition_by))
            .agg(count_if(should_delete), bool_and(should_delete))
            .collect()
        )
        depths = range(1, len(self.partition_by) + 1)
        to_keep = {
            leaf[:depth]
            for leaf, _, all_match in stats
            if not all_match
            for depth in depths
        }
        to_drop = {
            next(leaf[:d] for d in depths if leaf[:d] not in to_keep)
            for leaf, _, all_match in stats
            if all_match
        }
        self.truncate(*to_drop)
        if to_rewrite := [
            tuple(leaf)
            for leaf, match_count, all_match in stats
            if match_count and not all_match
        ]:
            self.rewrite(
                to_rewrite, self.read_partitions(to_rewrite).filter(~should_delete)
            )
        return sum(match_count for _, match_count, _ in stats)

    def rewrite(self, partitions: Collection, df: DataFrame) -> None:
        """Replace the contents of ``partitions`` with ``df``, which may be derived from this table.

        Spark replaces partitions one at a time, so a failure mid-commit could lose existing rows. The
        new data is therefore staged first, letting :meth:`recover` finish an interrupted commit. Call
        :meth:`recover` before reading the data that ``df`` is derived from.
        """
        self.create()
        staged_copy = SavedCopy(self._arrange(df), f"{self.path}/{_PENDING_DIR}")
        partition_values = sorted(
            [str(value) for value in _to_partition_tuple(partition)]
            for partition in partitions
        )
        files.write_text(
            self.spark,
            f"{staged_copy.path}/{_READY_MARKER}",
            json.dumps(partition_values),
        )
        self._publish(staged_copy.path, partition_values)
        staged_copy.discard()

    def recover(self) -> None:
        """Complete any :meth:`rewrite` that a previous run fully staged but did not publish."""
        for name in files.list_children(self.spark, f"{self.path}/{_PENDING_DIR}"):
            staged_path = f"{self.path}/{_PENDING_DIR}/{name}"
            partitions = files.read_json(self.spark, f"{staged_path}/{_READY_MARKER}")
            if partitions is not None:
                self._publish(staged_path, partitions)

    def truncate(self, *partitions: object) -> None:
        """Truncate ``partitions`` with a single static overwrite. Dynamic overwrite cannot empty a partition."""
        self.create()
        root = files.qualify_path(self.spark, self.path)
        paths = [
            root + self._folder(value).removeprefix(self.path)
            for value in self.stored_among(partitions)
        ]
        if not paths:
            return
        # An external table over just these partitions avoids a file listing, and dropping it removes only metadata.
        temp_table = f"default.skyledger_{uuid.uuid4().hex}"
        partition_specs = (
            f"PARTITION (fate = 'emptied', no = {i}) LOCATION {sql_string_literal(path)}"
            for i, path in enumerate(paths)
        )
        self.spark.sql(f"""
            CREATE TABLE {temp_table} (content INT) USING parquet OPTIONS (partitionOverwriteMode 'static')
            PARTITIONED BY (fate STRING, no INT) LOCATION {sql_string_literal(root)}
        """)
        try:
            self.spark.sql(f"ALTER TABLE {temp_table} ADD {' '.join(partition_specs)}")
            self.spark.sql(
                f"INSERT OVERWRITE {temp_table} PARTITION (fate = 'emptied', no) SELECT NULL, NULL WHERE false"
            )
        finally:
            self.spark.sql(f"DROP TABLE {temp_table}")

    def _publish(
        self, staged_path: str, partition_values: Sequence[Sequence[str]]
    ) -> None:
        partitions = list(map(_to_partition_tuple, partition_values))
        # Dynamic overwrite replaces only the leaf partitions present in the new data.
        self.truncate(
            *(
                partition
                for partition in partitions
                if len(partition) < len(self.partition_by)
            )
        )
        self._swap(self.spark.read.schema(self.schema).parquet(staged_path), partitions)
        files.write_text(self.spark, f"{staged_path}/{_READY_MARKER}", json.dumps(None))

    def _swap(self, df: DataFrame, partitions: Collection) -> None:
        """Run a dynamic overwrite, then truncate any of ``partitions`` whose files were not replaced."""
        files_before = {
            value: files.list_children(self.spark, self._folder(value))
            for value in partitions
        }
        self._write(df, "overwrite")
        files_after = {
            value: files.list_children(self.spark, self._folder(value))
            for value in partitions
        }
        self.truncate(
            *(
                value
                for value in partitions
                if files_before[value] and files_after[value] == files_before[value]
            )
        )

    def _folder(self, partition: object) -> str:
        levels = zip(self.partition_by, _to_partition_tuple(partition))
        return "/".join([self.path, *(f"{name}={value}" for name, value in levels)])

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format(self.format)
            .schema(self.schema)
            .options(**self.options)
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        df = df.to(self.schema)
        if self.layout is WriteLayout.BALANCED:
            return df.hint("rebalance", *self.partition_by)
        num_cores = self.spark.sparkContext.defaultParallelism
        if self.layout is WriteLayout.SCATTERED:
            return df.repartition(num_cores, *self.partition_by, spark_partition_id())
        return (
            df.repartition(num_cores, *self.partition_by)
            if self.layout is WriteLayout.ONE_FILE
            else df
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        self.create()
        (
            df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            .write.format(self.format)
            .options(**self.options, partitionOverwriteMode="dynamic")
            .option(_ATTEMPT_OPTION, secrets.randbelow(2**31))
            .partitionBy(*self.partition_by)
            .mode(mode)
            .save(self.path)
        )


def save_result(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Raises if ``path`` already exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
