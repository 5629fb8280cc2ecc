"""A size-bounded Bloom filter that prunes rows with no join match before a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
)

from skyledger.functions.columns import evaluate_once
from skyledger.llm.frames import unique_column_name

# Capped at 16 MB. A fuller filter passes more false positives to the exact join, but has no false negatives.
_MAX_CELLS = 1 << 21


class BloomFilter:
    """A blocked Bloom filter over the 64-bit ``hashes`` of ``df``. Each hash sets three bits in one 64-bit cell.

    The false positive rate is about 1 in 25 with ``per_cell=8`` hashes per cell, and 1 in 2,000 with ``per_cell=1``.
    """

    def __init__(self, df: DataFrame, hashes: Column, per_cell: int = 8):
        (distinct_count,) = df.agg(approx_count_distinct(hashes)).first()
        self._cells = np.zeros(
            min(distinct_count // per_cell + 1, _MAX_CELLS), np.uint64
        )
        cell_index, mask = self._place(hashes)
        cell_masks = (
            df.groupBy(cell_index.alias("cell"))
            .agg(bit_or(mask).alias("bits"))
            .toArrow()
        )
        self._cells[cell_masks["cell"].to_numpy()] = (
            cell_masks["bits"].to_numpy().view(np.uint64)
        )

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Check whether each of the unsigned ``hashes`` might be in the filter."""
        mask = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
        return self._cells[(hashes >> 18) % len(self._cells)] & mask == mask

    def split(self, df: DataFrame, hashes: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` by its non-null ``hashes`` into possible matches and definite non-matches, without a Python UDF."""
        # Use a scalar subquery, as a literal would be printed in full in every query plan description.
        cells = df.sparkSession.createDataFrame(
            pa.table({"cells": [self._cells.view(np.int64)]})
        ).scalar()
        hash_col = unique_column_name(df, "hash")
        cell_index, mask = self._place(col(hash_col))
        might_contain = get(cells, cell_index).bitwiseAND(mask) == mask
        hashed_df = df.withColumn(hash_col, evaluate_once(hashes))
        return hashed_df.filter(might_contain).drop(hash_col), hashed_df.filter(
            ~might_contain
        ).drop(hash_col)

    def _place(self, hashes: Column) -> tuple[Column, Column]:
        first_bit, second_bit, third_bit = (
            call_function(
                "shiftleft",
                lit(1).cast("long"),
                shiftright(hashes, shift).bitwiseAND(63).cast("int"),
            )
            for shift in (0, 6, 12)
        )
        cell_index = shiftrightunsigned(hashes, 18) % len(self._cells)
        return cell_index.cast("int"), first_bit.bitwiseOR(second_bit).bitwiseOR(
            third_bit
        )
