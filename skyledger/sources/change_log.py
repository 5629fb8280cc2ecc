"""A merge-on-read table that appends only changed rows and exposes the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from skyledger.operators.grouping import first_per_key
from skyledger.schemas import LONG, schema
from skyledger.sources.table import Table

# One day of 30-minute micro-batches.
MAX_EPOCHS = 48


class ChangeLog:
    """Stores changed rows in one partition per epoch, compacting them into one after ``max_epochs`` partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        key: Sequence[str],
        max_epochs: int = MAX_EPOCHS,
    ):
        self.table = Table(
            spark, path, schema(columns, epoch=LONG), ["epoch"], sort_by=key
        )
        self._key = key
        self._max_epochs = max_epochs

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys present in ``among``."""
        changes = self.table.read_partitions(self.table.partitions())
        if among is not None:
            changes = changes.join(
                among.select(*self._key).distinct(), list(self._key), "left_semi"
            )
        return first_per_key(changes, self._key, [desc("epoch")]).drop("epoch")

    def write(self, changes: DataFrame, epoch: int) -> None:
        """Write the rows that changed in ``epoch``, one per key. Replaying an epoch overwrites only its own rows."""
        self.table.recover()
        existing_epochs = list(map(int, self.table.partitions()))
        if len(existing_epochs) >= self._max_epochs and epoch not in existing_epochs:
            self.table.rewrite(
                existing_epochs,
                self.read().withColumn("epoch", lit(max(existing_epochs))),
            )
        self.table.overwrite(changes.withColumn("epoch", lit(epoch)))
