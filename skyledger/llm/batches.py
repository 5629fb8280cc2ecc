"""Helpers for processing Arrow batches in Python with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 256 * 1024


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split ``sizes`` into contiguous slices totalling about ``target_size``, exceeding it by at most one element."""
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // target_size)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def slice_by_bytes(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Split ``texts`` into contiguous row slices of about ``target_bytes`` each."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode ``texts`` to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        raw.decode(errors="replace") if raw else ""
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def make_text_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func(text, *other_values)`` as an Arrow UDF.

    Each batch is split with :func:`slice_by_bytes`, and only one slice is held as Python objects at a time.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *other_cols = columns
        results = []
        for row_slice in slice_by_bytes(texts):
            values = map(
                func,
                decode_texts(texts[row_slice]),
                *(col[row_slice].to_pylist() for col in other_cols)
            )
            results.append(pa.array(list(values), arrow_type))
        return pa.concat_arrays(results)

    return arrow_udf(apply, spark_type)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by the integer column ``key`` so that no key spans two output tables."""
    buffer, buffered_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if keys[-1] != buffered_key:
            split_index = int(np.searchsorted(keys, keys[-1]))
            if buffer or split_index:
                yield pa.Table.from_batches([*buffer, batch[:split_index]])
            buffer = []
            buffered_key = keys[-1]
            batch = batch[split_index:]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(sorted_values))
