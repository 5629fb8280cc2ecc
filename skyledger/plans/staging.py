"""Staging table holding the latest metrics per five-minute window and country."""

import json
import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_distinct,
    desc_nulls_last,
    lit,
    to_date,
    trunc,
    when,
)

from skyledger.functions.times import timestamp_literal, is_on_dates
from skyledger.operators import deliveries, gold
from skyledger.operators.grouping import first_per_key
from skyledger.schemas import (
    DATE,
    GOLD_LINES,
    LINE_ORDER,
    STAGING,
    TEXT,
    VERSIONED,
    WINDOW_KEY,
    schema,
)
from skyledger.sources import files
from skyledger.sources.catalog import SCOPE, Catalog, refresh_tables_at
from skyledger.sources.scratch import SavedCopy
from skyledger.sources.table import WriteLayout, Table
from skyledger.sources.warehouse import MixedLoadsError, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Line counts and affected window dates for a load. Duplicate lines are counted once."""

    lines_merged: int
    lines_rejected: int
    dates: frozenset[date]


def _partitions_for_dates(dates: Collection[date]) -> list[tuple]:
    return [(SCOPE, day.replace(day=1), day) for day in dates if day]


def _with_partition_columns(df: DataFrame) -> DataFrame:
    flight_date = to_date("window_start")
    return df.withColumns(
        {
            "scope": lit(SCOPE),
            "flight_month": trunc(flight_date, "month"),
            "flight_date": flight_date,
        }
    )


class StagingTable:
    """Persisted staging table, with one file per date partition.

    Each row records its source ``batch_id`` (or snapshot ID) and ``line_no``. Loads are therefore
    idempotent and can arrive out of order: older data never overwrites newer data. Snapshot IDs
    and batch IDs are not comparable, so a table accepts only one of the two source types.

    Rows inserted through SQL are visible immediately. The next load moves them into their partitions
    and deduplicates by key, keeping the most recently written row.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            schema(VERSIONED, scope=TEXT, flight_month=DATE, flight_date=DATE),
            partition_by=["scope", "flight_month", "flight_date"],
            sort_by=WINDOW_KEY,
            layout=WriteLayout.ONE_FILE,
        )
        self._served = f"{path}/scope={SCOPE}"
        self.quarantine = Table(
            spark,
            f"{path}_quarantine",
            schema(GOLD_LINES, reason=TEXT, produced_month=DATE),
            partition_by=["produced_month"],
            sort_by=LINE_ORDER,
        )

    def stored(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the table with its lineage columns, optionally filtered to ``dates``. The table must exist."""
        if dates is not None and not self._has_inserted_rows():
            return self.table.read_partitions(_partitions_for_dates(dates)).select(
                VERSIONED.names
            )
        df = (
            self.table.spark.read.schema(VERSIONED)
            .option("recursiveFileLookup", True)
            .parquet(self.table.path)
        )
        return (
            df
            if dates is None
            else df.filter(is_on_dates(to_date("window_start"), dates))
        )

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return the rows from :meth:`stored` without the lineage columns."""
        return self.stored(dates).select(STAGING.names)

    def serve(self, as_of: datetime | None = None, name: str | None = None) -> Catalog:
        """Register the table and its views in the SQL catalog. Later loads in this session refresh them."""
        self.table.create()
        files.make_folder(self.table.spark, self._served)
        catalog = Catalog(self.table.spark, self.table.path, name)
        catalog.set_up(as_of)
        return catalog

    def adopt(self, source_df: DataFrame) -> None:
        """Import rows from another staging table, preserving load times. Rows loaded here take precedence."""
        if files.count_children(self.table.spark, self._served):
            self._upsert(
                source_df,
                [
                    day
                    for (day,) in source_df.select(to_date("window_start"))
                    .distinct()
                    .collect()
                ],
            )
        else:
            self.table.overwrite(_with_partition_columns(source_df))
            refresh_tables_at(self.table.spark, self.table.path)

    def load_gold(self, metrics_df: DataFrame, load_time: datetime) -> LoadReport:
        """Upsert gold rows from any number of snapshots, keeping the latest snapshot per window key."""
        self._dedicate_to("snapshots")
        counts_by_date = dict(
            metrics_df.groupBy(to_date("window_start")).count().collect()
        )
        audit_columns = {
            "batch_id": col("snapshot_id"),
            "load_time": timestamp_literal(load_time),
        }
        self._upsert(
            deliveries.replace_nan_with_null(metrics_df).withColumns(audit_columns),
            counts_by_date,
        )
        return LoadReport(sum(counts_by_date.values()), 0, frozenset(counts_by_date))

    def load_lines(self, lines_df: DataFrame, load_time: datetime) -> LoadReport:
        """Upsert delivered gold lines and quarantine those missing a window or country."""
        self._dedicate_to("batches")
        window_date = when(gold.has_window_key(), to_date("window_start"))
        counts_by_date = dict(
            deliveries.convert_lines(lines_df)
            .groupBy(window_date)
            .agg(count_distinct(*LINE_ORDER))
            .collect()
        )
        rejected_count = counts_by_date.pop(None, 0)
        month = trunc(to_date("produced_at"), "month")
        self.quarantine.append_new(
            deliveries.get_rejected_lines(lines_df).withColumn("produced_month", month),
            LINE_ORDER,
        )
        self._upsert(
            deliveries.filter_loadable_lines(lines_df).withColumn(
                "load_time", timestamp_literal(load_time)
            ),
            counts_by_date,
        )
        report = LoadReport(
            sum(counts_by_date.values()), rejected_count, frozenset(counts_by_date)
        )
        logger.info(
            "merged %d gold lines and rejected %d",
            report.lines_merged,
            report.lines_rejected,
        )
        return report

    def _dedicate_to(self, source_type: str) -> None:
        self.table.create()
        marker_path = f"{self.table.path}/_loaded_from.json"
        if (existing_type := files.read_json(self.table.spark, marker_path)) is None:
            files.write_text(self.table.spark, marker_path, json.dumps(source_type))
        elif existing_type != source_type:
            raise MixedLoadsError(
                f"{self.table.path} is loaded from {existing_type}, whose ids say nothing about those of {source_type}"
            )

    def _has_inserted_rows(self) -> bool:
        return any(
            name.endswith(".parquet")
            for name in files.list_children(self.table.spark, self._served)
        )

    def _upsert(self, updates_df: DataFrame, dates: Collection[date]) -> None:
        self.table.recover()
        if self._has_inserted_rows():
            latest_first = [desc_nulls_last("load_time"), asc_nulls_first("batch_id")]
            self.table.rewrite(
                [SCOPE],
                _with_partition_columns(
                    first_per_key(self.stored(), WINDOW_KEY, latest_first)
                ),
            )
        self.table.upsert(
            _with_partition_columns(updates_df),
            _partitions_for_dates(dates),
            WINDOW_KEY,
            version=LINE_ORDER,
        )
        refresh_tables_at(self.table.spark, self.table.path)


def upsert_lines(
    warehouse: Warehouse, lines_df: DataFrame, load_time: datetime
) -> None:
    """Upsert delivered gold lines into the warehouse.

    Deduplicates to the latest line per window key in Spark, so the database receives each key only once.
    """
    latest_df = deliveries.get_latest_lines(deliveries.filter_loadable_lines(lines_df))
    warehouse.upsert(latest_df.withColumn("load_time", timestamp_literal(load_time)))


def load_warehouse(
    warehouse: Warehouse, lines_df: DataFrame, load_time: datetime
) -> DataFrame:
    """Create the table if needed, run :func:`upsert_lines`, and return inserted, updated and discarded counts per batch."""
    warehouse.create_if_absent()
    outcomes = SavedCopy(
        deliveries.count_merge_outcomes(lines_df, warehouse.read().select(*WINDOW_KEY))
    )
    upsert_lines(warehouse, lines_df, load_time)
    return outcomes.rows
