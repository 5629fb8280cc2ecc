"""Read silver or gold CSV files for validation or loading, resolving columns from each file's header."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_position,
    col,
    collect_list,
    count,
    element_at,
    exists,
    get,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    split,
    unix_micros,
)
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.functions.times import micros_to_timestamp
from skyledger.operators.grouping import Transform, join_lookup
from skyledger.sources.files import list_input_uris, status
from skyledger.sources.landing import with_new_ids
from skyledger.sources.scratch import SavedCopy

# Use RFC 4180 quoting and disable trimming so that any string round-trips unchanged.
CSV_DIALECT = {
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Initial number of fields to read. The scan is retried with more if any header extends into the upper half.
_DEFAULT_FIELD_COUNT = 24


@dataclass(frozen=True)
class CsvLayer:
    """A CSV dataset: ``files`` holds each file's header and snapshot ID, and ``records`` the raw string values."""

    files: DataFrame
    records: DataFrame

    def silver_files(self) -> DataFrame:
        """Return snapshot metadata for the quality gate. Multi-file snapshots list only the columns common to all files."""
        headers = collect_list("column_names")
        common_columns = aggregate(
            headers, headers[0], lambda acc, header: array_intersect(acc, header)
        )
        snapshots = self.files.groupBy("snapshot_id", "feed")
        return snapshots.agg(
            F.max("landed_at").alias("written_at"), common_columns.alias("column_names")
        )

    def silver_rows(self) -> DataFrame:
        """Cast the records to the silver schema. Missing columns and values that fail to cast become null."""
        return self._typed(schemas.SILVER, snapshot_id=col("snapshot_id"))

    def gold_lines(self) -> DataFrame:
        """Convert the records to gold lines for the loader, with one batch per snapshot."""
        line_no = col("record_no") - col("header_no") + col("lines_before")
        batch_metadata = {
            "batch_id": col("snapshot_id"),
            "line_no": line_no,
            "produced_at": col("landed_at"),
        }
        return self._typed(schemas.GOLD_LINES, **batch_metadata)

    def _typed(self, columns: StructType, **overrides: Column) -> DataFrame:
        def parse_field(name: str) -> Column:
            position = array_position("column_names", name).cast("int")
            return get("values", position - 1).try_cast(columns[name].dataType)

        rows = join_lookup(
            self.records.drop("landed_at"), self.files, ["file_name"]
        ).filter("record_no > header_no")
        return rows.select(
            *(
                (overrides[name] if name in overrides else parse_field(name)).alias(
                    name
                )
                for name in columns.names
            )
        )


def with_own_ids(files: DataFrame) -> DataFrame:
    """Assign each file its own snapshot ID: ``42.csv`` gets 42, and other files get IDs based on their timestamps."""
    parsed_id = regexp_extract("file_name", r"/(0|-?[1-9][0-9]*)\.csv$", 1).try_cast(
        "long"
    )
    files_with_new_ids = with_new_ids(files.filter(parsed_id.isNull()))
    return (
        files.withColumn("snapshot_id", parsed_id)
        .filter(parsed_id.isNotNull())
        .unionByName(files_with_new_ids)
    )


def read_csv_layer(
    spark: SparkSession, path: str, assign_ids: Transform = with_own_ids
) -> CsvLayer:
    """Read every ``*.csv`` under ``path``, regardless of its columns or their order. Fails if the path is missing.

    ``assign_ids`` adds a ``snapshot_id`` to each file. The feed defaults to the name of the file's parent directory.
    An empty file has no columns and no rows.
    """
    field_count, records = _DEFAULT_FIELD_COUNT, None
    while True:
        scan = _scan_records(spark, path, field_count)
        records = SavedCopy(scan, replaces=records)
        headers = SavedCopy(_extract_headers(records.rows))
        if headers.rows.filter(
            exists(
                F.slice("column_names", field_count // 2 + 1, field_count), isnotnull
            )
        ).isEmpty():
            break
        headers.discard()
        field_count *= 4

    with headers as non_empty_files:
        files = _with_empty_files(non_empty_files, list_input_uris(scan))
        files = assign_ids(
            files.withColumn("feed", element_at(split("file_name", "/"), -2))
        )
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("snapshot_id").orderBy("file_name")
        )
        return CsvLayer(
            SavedCopy(
                files.withColumn("lines_before", cumulative_lines - col("lines"))
            ).rows,
            records.rows,
        )


def _scan_records(spark: SparkSession, path: str, field_count: int) -> DataFrame:
    """Read each record's first ``field_count`` values. A single task reads each file, so ``record_no`` follows row order."""
    raw_schema = schemas.schema(
        **{f"field_{index}": schemas.TEXT for index in range(field_count)}
    )
    reader = spark.read.options(
        **CSV_DIALECT, recursiveFileLookup="true", pathGlobFilter="*.csv"
    ).schema(raw_schema)
    return reader.csv(path).select(
        _normalize_uri(col("_metadata.file_path")),
        micros_to_timestamp(unix_micros("_metadata.file_modification_time")).alias(
            "landed_at"
        ),
        monotonically_increasing_id().alias("record_no"),
        array(*raw_schema.names).alias("values"),
    )


def _normalize_uri(uri: Column) -> Column:
    """Normalize a URI to a single slash after the scheme, since Spark returns either one or three."""
    return replace(uri, lit(":///"), lit(":/")).alias("file_name")


def _extract_headers(records: DataFrame) -> DataFrame:
    return records.groupBy("file_name", "landed_at").agg(
        min_by("values", "record_no").alias("column_names"),
        F.min("record_no").alias("header_no"),
        (count("*") - 1).alias("lines"),
    )


def _with_empty_files(headers: DataFrame, uris: list[str]) -> DataFrame:
    """Add a row to ``headers`` for each file in ``uris`` with no records, so that the quality gate still checks it."""
    spark = headers.sparkSession
    all_files = spark.createDataFrame(
        pa.table({"uri": pa.array(uris, pa.string())})
    ).select(_normalize_uri(col("uri")))
    empty_files = [
        (uri, status(spark, uri).micros)
        for (uri,) in all_files.join(headers, "file_name", "left_anti").collect()
    ]
    if not empty_files:
        return headers
    empty_files_df = spark.createDataFrame(empty_files, "file_name string, micros long")
    return headers.union(
        empty_files_df.select(
            "file_name", micros_to_timestamp("micros"), array(), lit(0), lit(0)
        )
    )
