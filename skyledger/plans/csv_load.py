"""Validate external silver CSV files, aggregate them to gold CSV and load the staging table."""

import logging
from datetime import datetime

from skyledger import schemas
from skyledger.operators import gate, gold
from skyledger.plans.layers import GateOutput, validate_silver_files
from skyledger.plans.staging import StagingTable
from skyledger.sources.daily_csv import CSV_OPTIONS, open_csv

logger = logging.getLogger(__name__)


def load_silver_csv(
    input_dir: str,
    staging: StagingTable,
    output_dir: str,
    as_of: datetime,
    strict: bool = False,
) -> GateOutput:
    """Validate each CSV file in ``input_dir`` using its own header, and upsert the windows of those that pass.

    Writes the quality gate ``report``, the ``quarantine`` and the ``gold`` CSV to the new directory
    ``output_dir``, then loads the gold CSV. Each file is aggregated separately and the highest snapshot
    ID takes precedence for each window, so the load is idempotent. An invalid file blocks the others
    only if ``strict`` is set. A missing ``input_dir`` raises an error.
    """
    spark = staging.table.spark
    silver_csv = open_csv(spark, input_dir)
    gate_output = validate_silver_files(
        silver_csv.silver_files(), silver_csv.silver_rows(), output_dir, strict
    )
    if failed_count := gate.failures(gate_output.report).count():
        logger.warning(
            "%d files failed the gate; %s/report says why", failed_count, output_dir
        )

    gold.window_metrics(gate_output.released).to(schemas.GOLD).write.options(
        **CSV_OPTIONS
    ).csv(f"{output_dir}/gold")
    staging.load_gold(
        spark.read.schema(schemas.GOLD)
        .options(**CSV_OPTIONS)
        .csv(f"{output_dir}/gold"),
        as_of,
    )
    return gate_output
