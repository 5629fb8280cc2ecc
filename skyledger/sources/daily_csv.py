"""CSV exports of the silver or gold layer, with one partition per feed and run date holding the latest run."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    sha2,
    to_date,
    when,
)
from pyspark.sql.types import StructField, StructType

from skyledger.functions.numbers import nan_to_null
from skyledger.operators.grouping import join_lookup
from skyledger.schemas import (
    DATE,
    DOUBLE,
    LONG,
    SILVER,
    SILVER_COLUMNS,
    TEXT,
    WINDOW_METRICS,
    select_fields,
    schema,
)
from skyledger.sources.csv_layers import CSV_DIALECT, CsvLayer, read_csv_layer
from skyledger.sources.scratch import SavedCopy
from skyledger.sources.table import WriteLayout, Table

SILVER_EXPORT = select_fields(SILVER, *SILVER_COLUMNS)
GOLD_EXPORT = WINDOW_METRICS

CSV_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "enforceSchema": "false",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "mode": "FAILFAST",
}

_PARTITION_SCHEMA = schema(run_date=DATE, feed_folder=TEXT)


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the maximum ``snapshot_id`` per ``feed`` and ``run_date`` (the date of ``written_at``)."""
    daily_runs = runs.groupBy("feed", to_date("written_at").alias("run_date"))
    return daily_runs.agg(F.max("snapshot_id").alias("snapshot_id"))


def _run_table(spark: SparkSession, path: str) -> Table:
    """Return the metadata table that tracks which snapshot each export partition contains."""
    return Table(
        spark,
        f"{path}/_runs/last",
        schema(feed=TEXT, snapshot_id=LONG, run_date=DATE),
        ["run_date"],
    )


def _safe_folder_name(feed: Column) -> Column:
    """Return the feed name if it is valid and unambiguous on every file system, otherwise its SHA-256 hash."""
    return when(feed.rlike(r"\A[a-z][a-z0-9_.-]{0,60}\z"), feed).otherwise(
        sha2(feed, 256)
    )


def _normalize_csv_nulls(field: StructField) -> Column:
    """Convert NaN and empty strings to null, since CSV represents every missing value as an empty field."""
    if field.dataType == DOUBLE:
        return nan_to_null(field.name)
    return nullif(field.name, lit("")) if field.dataType == TEXT else col(field.name)


class DailyCsv:
    """Reads and writes the daily CSV exports of one layer, using ``columns`` as the row schema."""

    def __init__(self, spark: SparkSession, path: str, columns: StructType):
        self._columns = columns
        self._runs = _run_table(spark, path)
        self._table = Table(
            spark,
            path,
            schema(schema(feed=TEXT), columns, _PARTITION_SCHEMA),
            partition_by=_PARTITION_SCHEMA.names,
            layout=WriteLayout.SCATTERED,
            format="csv",
            options=CSV_OPTIONS,
        )

    def write(self, runs: DataFrame, rows: DataFrame) -> None:
        """Overwrite the partition for each feed and date in ``runs`` with the ``rows`` of its latest snapshot.

        ``runs`` must have ``snapshot_id``, ``feed`` and ``written_at``. An empty latest run produces a header-only
        file, and a run older than the one already exported is skipped. Both inputs are read once.
        """
        self._table.create()
        normalized = rows.select(
            "snapshot_id",
            *(_normalize_csv_nulls(field).alias(field.name) for field in self._columns),
        )
        with SavedCopy(
            runs.select("snapshot_id", "feed", "written_at").hint("rebalance")
        ) as incoming_runs:
            latest_runs = get_latest_runs(incoming_runs)
            self._runs.upsert(
                latest_runs,
                self._runs.partitions_of(latest_runs),
                ["feed", "run_date"],
                ["snapshot_id"],
            )
            pending_runs = self.runs().join(incoming_runs, "snapshot_id", "left_semi")
            pending_runs = pending_runs.withColumn(
                "feed_folder", _safe_folder_name(col("feed"))
            )
            with SavedCopy(
                join_lookup(normalized, pending_runs, ["snapshot_id"])
            ) as export_rows:
                self._table.overwrite(export_rows)
                self._write_headers(
                    pending_runs.join(
                        export_rows.select("snapshot_id").distinct(),
                        "snapshot_id",
                        "left_anti",
                    )
                )

    def _write_headers(self, empty_runs: DataFrame) -> None:
        """Write the header as the only row of each empty run, since Spark writes no file for an empty partition."""
        column_names = ["feed", *self._columns.names]
        string_schema = schema(
            schema(**dict.fromkeys(column_names, TEXT)), _PARTITION_SCHEMA
        )
        headerless_table = replace(
            self._table,
            schema=string_schema,
            options={**CSV_OPTIONS, "header": "false"},
        )
        headerless_table.overwrite(
            empty_runs.withColumns({name: lit(name) for name in column_names})
        )

    def runs(self) -> DataFrame:
        """Return the exported ``snapshot_id`` for each ``feed`` and ``run_date``."""
        return self._runs.read()

    def read(self) -> DataFrame:
        """Read all exports with the declared schema. Fails if the path is missing."""
        feed = coalesce("feed", lit("")).alias("feed")
        return self._table.read().select(feed, "run_date", *self._columns.names)


def open_csv(spark: SparkSession, path: str) -> CsvLayer:
    """Read the CSV files under ``path`` for validation or loading. :class:`DailyCsv` exports keep their snapshot IDs."""
    run_table = _run_table(spark, path)
    if not run_table.exists():
        return read_csv_layer(spark, path)

    def assign_ids(files: DataFrame) -> DataFrame:
        partition_columns = {
            name: regexp_extract("file_name", f".*/{name}=([^/]*)/", 1)
            for name in _PARTITION_SCHEMA.names
        }
        keyed_files = (
            files.drop("feed")
            .withColumns(partition_columns)
            .withColumn("run_date", col("run_date").try_cast("date"))
        )
        return keyed_files.join(
            run_table.read().withColumn("feed_folder", _safe_folder_name(col("feed"))),
            _PARTITION_SCHEMA.names,
        )

    return read_csv_layer(spark, path, assign_ids)
