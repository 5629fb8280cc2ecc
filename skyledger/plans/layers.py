"""Build the stored silver and gold layers, with a data quality gate between them."""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from skyledger import schemas
from skyledger.operators import cleaning, gate, gold, payloads
from skyledger.operators.grouping import join_lookup
from skyledger.plans.bronze import with_ingest_date
from skyledger.plans.lake import EVERYTHING, Lake, Span
from skyledger.sources.datasets import repartition_snapshots
from skyledger.sources.scratch import cached
from skyledger.sources.table import Table, save_result


def remove_snapshots(
    table: Table, snapshots: DataFrame, span: Span = EVERYTHING
) -> None:
    """Delete rows that a previous complete or partial run wrote for ``snapshots``, which must be within ``span``.

    A partition is rewritten only if it contains both snapshots to delete and snapshots to keep.
    """
    table.create()
    table.recover()
    candidate_partitions = table.partitions()
    if candidate_partitions and span != EVERYTHING:
        candidate_partitions = table.partitions_of(span.read(table))
    if not candidate_partitions:
        return
    ids_to_delete = snapshots.select("snapshot_id").distinct()
    stored_snapshots = (
        table.read_partitions(candidate_partitions)
        .select("snapshot_id", table.partition_by[0])
        .distinct()
    )
    flagged_snapshots = join_lookup(
        stored_snapshots,
        ids_to_delete.withColumn("goes", lit(True)),
        ["snapshot_id"],
        "left",
    )
    should_delete = isnotnull("goes")
    in_span = col("snapshot_id").between(span.first_id, span.last_id)
    delete_flags = table.partitions_of(
        flagged_snapshots,
        struct(bool_or(should_delete & in_span), bool_and(should_delete)),
    )
    table.truncate(
        *(
            partition
            for partition, (delete_any, delete_all) in delete_flags.items()
            if delete_any and delete_all
        )
    )
    if partitions_to_rewrite := [
        partition
        for partition, (delete_any, delete_all) in delete_flags.items()
        if delete_any and not delete_all
    ]:
        table.rewrite(
            partitions_to_rewrite,
            join_lookup(
                table.read_partitions(partitions_to_rewrite),
                ids_to_delete,
                ["snapshot_id"],
                "left_anti",
            ),
        )


def replace_snapshots(
    table: Table, df: DataFrame, snapshots: DataFrame, span: Span = EVERYTHING
) -> None:
    """Replace the table's rows for ``snapshots`` with ``df``. The snapshots must be within ``span``."""
    remove_snapshots(table, snapshots, span)
    table.append(df)


def build_silver(
    lake: Lake,
    snapshots: DataFrame,
    span: Span = EVERYTHING,
    rules: cleaning.CleaningRules = cleaning.DEFAULT_RULES,
) -> None:
    """Clean raw ``snapshots`` into ``lake.silver`` and ``lake.dropped``, with one parse and one write.

    The validation results and drop counts in ``lake.payload_checks`` are then computed by reading back
    a few columns of those files.
    """
    lake.reports.create()
    checked_reports = cleaning.apply_rules_to_payloads(
        with_ingest_date(repartition_snapshots(snapshots)), rules
    )
    routed_reports = checked_reports.withColumn(
        "layer", when(isnull("drop_reason"), "silver").otherwise("dropped")
    )
    with cached(snapshots.select("snapshot_id").distinct()) as snapshot_ids:
        for table in (lake.silver, lake.dropped):
            remove_snapshots(table, snapshot_ids, span)
        lake.reports.append(routed_reports)
        replace_snapshots(
            lake.payload_checks,
            _count_dropped_reports(lake, snapshots, span, rules),
            snapshot_ids,
            span,
        )


def _count_dropped_reports(
    lake: Lake, snapshots: DataFrame, span: Span, rules: cleaning.CleaningRules
) -> DataFrame:
    partitions = (
        ["silver", "dropped"]
        if span.dates is None
        else list(product(["silver", "dropped"], span.dates))
    )
    stored_reports = lake.reports.read_partitions(partitions).filter(
        col("snapshot_id").between(span.first_id, span.last_id)
    )
    counts = stored_reports.groupBy(
        "snapshot_id", "ingest_date", "verdict", "state_count"
    ).agg(*cleaning.funnel_aggregates(rules))
    return counts.join(snapshots.select("snapshot_id"), "snapshot_id", "left_semi")


def validate_silver(lake: Lake, span: Span = EVERYTHING) -> None:
    """Run the quality gate on stored silver data, writing to ``lake.gate_report`` and ``lake.quarantine``."""
    checks = span.read(lake.payload_checks)
    silver = span.read(lake.silver)
    accepted = checks.filter(col("verdict") == payloads.ACCEPTED).select(
        "snapshot_id", "ingest_date"
    )
    replace_snapshots(
        lake.gate_report,
        gate.build_post_cleaning_report(accepted, silver),
        checks,
        span,
    )
    replace_snapshots(
        lake.quarantine,
        gate.get_quarantined_rows(silver, span.read(lake.gate_report)),
        checks,
        span,
    )


def build_gold(lake: Lake, span: Span = EVERYTHING) -> None:
    """Aggregate stored silver data into ``lake.gold`` for the snapshots that passed the quality gate."""
    metrics = gold.window_metrics(span.read(lake.silver), "ingest_date")
    valid_metrics = gate.released(metrics, span.read(lake.gate_report))
    replace_snapshots(lake.gold, valid_metrics, span.read(lake.payload_checks), span)


def get_rejected_snapshots(lake: Lake, span: Span = EVERYTHING) -> DataFrame:
    """Return the snapshots rejected before gold, with the ``stage`` and the first failed check."""
    payload_failures = span.read(lake.payload_checks).filter(
        col("verdict") != payloads.ACCEPTED
    )
    gate_failures = gate.failures(span.read(lake.gate_report))
    return payload_failures.select(
        "snapshot_id", lit("silver").alias("stage"), "verdict"
    ).union(gate_failures.select("snapshot_id", lit("gate"), "verdict"))


@dataclass(frozen=True)
class GateOutput:
    """The outputs written by :func:`validate_silver_files`."""

    report: DataFrame
    released: DataFrame
    quarantined: DataFrame


def validate_silver_files(
    files: DataFrame, silver: DataFrame, output_dir: str, strict: bool = False
) -> GateOutput:
    """Run the quality gate on external silver files, writing the results to the new directory ``output_dir``.

    If ``strict`` is set, any failing file raises :class:`gate.QualityError` and no valid rows are written.
    """
    report = save_result(
        gate.gate_report(files, silver).select(*gate.REPORT_COLUMNS),
        f"{output_dir}/report",
    )
    quarantined = save_result(
        gate.get_quarantined_rows(silver, report), f"{output_dir}/quarantine"
    )
    if strict:
        gate.raise_on_failure(report)
    return GateOutput(
        report,
        save_result(gate.released(silver, report), f"{output_dir}/released"),
        quarantined,
    )


def aggregate_files(silver: DataFrame, path: str) -> DataFrame:
    """Aggregate external silver rows into the gold table at ``path`` and return its contents.

    Raises :class:`gold.EmptyInputError` if the input is empty.
    """
    table = Table(
        silver.sparkSession,
        path,
        schemas.schema(schemas.GOLD, flight_date=schemas.DATE),
        ["flight_date"],
    )
    metrics = gold.window_metrics(gold.require_non_empty(silver))
    replace_snapshots(
        table, metrics.withColumn("flight_date", to_date("window_start")), silver
    )
    return table.read().select(schemas.GOLD.names)
