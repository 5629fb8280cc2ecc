"""JDBC access to the staging table in an external SQL database."""

import sys
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, java_method, lit, sha2, when

from skyledger import schemas
from skyledger.functions.numbers import clamp, nan_to_null
from skyledger.functions.times import MICROS, timestamp_to_micros, to_epoch
from skyledger.sources import warehouse_views
from skyledger.sources.scratch import cached

# Databases differ in case sensitivity, trailing-space comparison, maximum key length and time zone
# handling. The primary key is therefore the window start in epoch microseconds, which also keeps
# a load's rows adjacent in the index, plus a hash of the country.
_MERGE_KEY = ("window_key", "country_key")
_COLUMNS_DDL = """
    window_key BIGINT NOT NULL,
    country_key CHAR(32) NOT NULL,
    window_start TIMESTAMP NOT NULL,
    origin_country {text_type} NOT NULL,
    total_flights BIGINT,
    avg_velocity DOUBLE PRECISION,
    max_velocity DOUBLE PRECISION,
    avg_altitude DOUBLE PRECISION,
    on_ground_count BIGINT,
    load_time TIMESTAMP,
    batch_id BIGINT,
    line_no BIGINT
"""
_MERGE_CONDITION = " AND ".join(
    f"existing.{name} = incoming.{name}" for name in _MERGE_KEY
)

# Same version order as the staging table: batch or snapshot ID, then line number. Rows without an ID count as oldest.
_IS_NOT_OLDER = """
    existing.batch_id IS NULL OR incoming.batch_id > existing.batch_id
    OR incoming.batch_id = existing.batch_id AND (existing.line_no IS NULL OR incoming.line_no >= existing.line_no)
"""

# Standard SQL has no infinity, so the maximum double is used as a sentinel.
_INFINITY_SENTINEL = sys.float_info.max


class MixedLoadsError(ValueError):
    """Raised when a load would mix snapshots and delivered batches in one table, as their IDs are not comparable."""


@dataclass(frozen=True)
class Warehouse:
    """A table in a database that supports standard ``MERGE``. Pass credentials in ``properties``."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table: str = "window_metrics"
    max_connections: int = 8
    text_type: str = "CLOB"
    """The database's column type for unbounded text."""
    epoch_sql: str = "EXTRACT(EPOCH FROM CURRENT_TIMESTAMP)"
    """The database's SQL expression for the current time in epoch seconds."""

    def create_if_absent(self) -> None:
        """Create the table unless it can already be queried."""
        self._create_if_absent(
            self.table, f"{self._columns}, PRIMARY KEY ({', '.join(_MERGE_KEY)})"
        )

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return self._execute(f"SELECT MAX(window_key) FROM {self.table}") is None

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned into equal time ranges, with lowercase column names."""
        min_key, max_key = (
            self._execute(f"SELECT {agg}(window_key) FROM {self.table}") or 0
            for agg in ("MIN", "MAX")
        )
        partition_options = {
            "lowerBound": min_key,
            "upperBound": max_key,
            "numPartitions": self.max_connections,
        }
        df = self._read(self.table, column="window_key", **partition_options).select(
            schemas.STAGING.names
        )
        return df.withColumns(
            {name: _restore_infinities(col(name)) for name in schemas.FLOAT_MEASURES}
        )

    def upsert(self, metrics_df: DataFrame) -> None:
        """Upsert staging rows, which must have unique keys. Rows are never deleted.

        As in ``StagingTable``, a row never replaces one with a higher (``batch_id``, ``line_no``). The executors
        write to a work table in parallel, and a single ``MERGE`` applies it atomically. NaN is written as null.
        Infinities are clamped to the finite double range and restored by :meth:`read`.
        """
        keys = {
            "window_key": timestamp_to_micros("window_start"),
            "country_key": sha2("origin_country", 256).substr(1, 32),
        }
        measures = {
            name: clamp(nan_to_null(name), -_INFINITY_SENTINEL, _INFINITY_SENTINEL)
            for name in schemas.FLOAT_MEASURES
        }
        options = {
            **self.properties,
            "batchsize": "10000",
            "numPartitions": str(self.max_connections),
        }
        # Unlike uuid(), this generates new values when a task is retried.
        send_id = java_method(lit("java.util.UUID"), lit("randomUUID"))
        prepared_df = metrics_df.to(schemas.VERSIONED).withColumns({**keys, **measures})
        with cached(
            prepared_df.sortWithinPartitions(*_MERGE_KEY)
        ) as df, self._work_table() as work_table:
            df.withColumn("send_id", send_id).write.jdbc(
                self.url, work_table, "append", options
            )
            self._drop_repeats(work_table, df.count())
            self._merge(work_table)

    def serve_views(self, as_of: datetime | None = None) -> None:
        """Create or replace the ``<table>_daily`` and ``<table>_last_24h`` views, then call :meth:`set_clock`."""
        self._create_if_absent(
            self._clock, "reader VARCHAR(128) NOT NULL, micros BIGINT NOT NULL"
        )
        system_time_sql = f"CAST({self.epoch_sql} AS BIGINT) * {MICROS}"
        now_sql = f"(SELECT COALESCE(MAX(micros), {system_time_sql}) FROM {self._clock} WHERE reader = CURRENT_USER)"
        for name, query in warehouse_views.definitions(self.table, now_sql).items():
            # Standard SQL has neither CREATE OR REPLACE VIEW nor DROP VIEW IF EXISTS.
            with suppress(Py4JJavaError):
                self._execute(f"DROP VIEW {name}")
            self._execute(f"CREATE VIEW {name} AS {query}")
        self.set_clock(as_of)

    def set_clock(self, as_of: datetime | None) -> None:
        """Pin the 24-hour view's reference time to ``as_of`` for this database user. Pass None to use the current time."""
        self._execute(f"DELETE FROM {self._clock} WHERE reader = CURRENT_USER")
        if as_of:
            self._execute(
                f"INSERT INTO {self._clock} VALUES (CURRENT_USER, {round(to_epoch(as_of) * MICROS)})"
            )

    def read_views(self) -> tuple[DataFrame, DataFrame]:
        """Read the daily summary and 24-hour activity views from the database."""
        return self._read(f"{self.table}_daily"), self._read(f"{self.table}_last_24h")

    @property
    def _columns(self) -> str:
        return _COLUMNS_DDL.format(text_type=self.text_type)

    @property
    def _clock(self) -> str:
        return f"{self.table}_clock"

    def _create_if_absent(self, name: str, columns_ddl: str) -> None:
        try:
            self._execute(f"SELECT COUNT(*) FROM {name} WHERE 1 = 0")
        except Py4JJavaError:
            self._execute(f"CREATE TABLE {name} ({columns_ddl})")

    def _read(self, name: str, **partition_options: object) -> DataFrame:
        options = {
            **self.properties,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        df = self.spark.read.jdbc(
            self.url, name, properties=options, **partition_options
        )
        return df.toDF(*(column.lower() for column in df.columns))

    def _drop_repeats(self, work_table: str, expected_count: int) -> None:
        """Deduplicate the work table. A task that is lost after committing writes its rows again on retry."""
        if self._execute(f"SELECT COUNT(*) FROM {work_table}") != expected_count:
            retained_ids_sql = f"SELECT MIN(send_id) FROM {work_table} GROUP BY {', '.join(_MERGE_KEY)}"
            self._execute(
                f"DELETE FROM {work_table} WHERE send_id IN (SELECT send_id FROM {work_table} EXCEPT {retained_ids_sql})"
            )

    def _merge(self, work_table: str) -> None:
        """Merge a work table into the target. If the target is empty, use ``INSERT``, which is several times faster."""
        columns = [*_MERGE_KEY, *schemas.VERSIONED.names]
        columns_sql = ", ".join(columns)
        if self.is_empty():
            self._execute(
                f"INSERT INTO {self.table} ({columns_sql}) SELECT {columns_sql} FROM {work_table}"
            )
            return
        if self._execute(f"""
            SELECT COUNT(*) FROM {work_table} incoming JOIN {self.table} existing ON {_MERGE_CONDITION}
            WHERE incoming.batch_id IS NOT NULL AND incoming.line_no IS NULL AND existing.line_no IS NOT NULL
               OR existing.batch_id IS NOT NULL AND existing.line_no IS NULL AND incoming.line_no IS NOT NULL
        """):
            raise MixedLoadsError(
                f"{self.table} would get windows from both snapshots and batches"
            )
        update_cols = (*schemas.MEASURES, "load_time", *schemas.LINE_ORDER)
        self._execute(f"""
            MERGE INTO {self.table} existing USING {work_table} incoming ON {_MERGE_CONDITION}
            WHEN MATCHED AND ({_IS_NOT_OLDER})
                THEN UPDATE SET {", ".join(f"{name} = incoming.{name}" for name in update_cols)}
            WHEN NOT MATCHED THEN INSERT ({columns_sql}) VALUES ({", ".join(f"incoming.{name}" for name in columns)})
        """)

    @contextmanager
    def _work_table(self) -> Iterator[str]:
        name = f"{self.table}_load_{uuid.uuid4().hex[:12]}"
        self._execute(
            f"CREATE TABLE {name} ({self._columns}, send_id CHAR(36) NOT NULL)"
        )
        try:
            yield name
        finally:
            self._execute(f"DROP TABLE {name}")

    def _execute(self, sql: str) -> int | None:
        """Execute a statement and return its first result value as an integer, or None if there is none."""
        with closing(_connect(self.spark, self.url, self.properties)) as connection:
            statement = connection.createStatement()
            result_set = statement.getResultSet() if statement.execute(sql) else None
            value = (
                result_set.getString(1) if result_set and result_set.next() else None
            )
            return None if value is None else int(value)


def _restore_infinities(measure: Column) -> Column:
    return when(F.abs(measure) == _INFINITY_SENTINEL, measure * float("inf")).otherwise(
        measure
    )


def _connect(spark: SparkSession, url: str, properties: Mapping[str, str]):
    java_properties = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    return spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)


@contextmanager
def embedded_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a new in-memory Derby warehouse for testing loads. It opens no port and is dropped on exit.

    The database is visible only within its own process, so Spark must run in local mode.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "executors cannot reach an embedded database; pass a Warehouse of your own"
        )
    url = f"jdbc:derby:memory:skyledger_{uuid.uuid4().hex}"
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    with closing(_connect(spark, f"{url};create=true", {})) as connection:
        # Derby's built-in time functions return only local time.
        connection.createStatement().execute("""
            CREATE FUNCTION epoch_millis() RETURNS BIGINT
            LANGUAGE JAVA PARAMETER STYLE JAVA NO SQL EXTERNAL NAME 'java.lang.System.currentTimeMillis'
        """)
    try:
        yield Warehouse(spark, url, epoch_sql="epoch_millis() / 1000")
    finally:
        # Derby reports a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            _connect(spark, f"{url};drop=true", {})
