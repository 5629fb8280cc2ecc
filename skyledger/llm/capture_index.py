"""A globally ordered index of web captures, built by an external merge of locally sorted runs."""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    lpad,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from skyledger.functions.columns import ColumnOrName, as_column, numeric_array_literal
from skyledger.llm.batches import runs
from skyledger.llm.frames import uniform_hash
from skyledger.operators.grouping import shuffle_partitions
from skyledger.sources.scratch import SavedCopy

CAPTURES_PER_RANGE = 200_000

_SAMPLES_PER_RANGE = 32

# Captures the host, port, path and query of a URL, skipping the scheme, user info, leading "www." and fragment.
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)\.?(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#|$)"


def url_key(url: ColumnOrName) -> Column:
    """Canonicalize a URL to the SURT-style sort key used by web archives, which keeps a site's pages adjacent.

    ``https://www.Example.org:443/a/?z=1&b=2#top`` becomes ``org,example)/a?b=2&z=1``. Null is treated as empty.
    """
    normalized = lower(
        regexp_replace(coalesce(as_column(url), lit("")), r"[\x00-\x20]", "%20")
    )
    host, port, path, query = (
        regexp_extract(normalized, _URL_PATTERN, group) for group in range(1, 5)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)$", ""),
        lit(")/"),
        btrim(path, lit("/")),
        regexp_replace(array_join(sort_array(split(query, "&")), "&"), "^(?=.)", "?"),
    )


def merge_runs(sorted_runs: Sequence[Iterable]) -> Iterator:
    """Perform a stable k-way merge of sorted runs using a loser tree. Values must not be None.

    Each internal node stores the run that lost the comparison there. The winning run's next value is
    compared only with the losers on its path to the root, which takes log2(k) comparisons for k runs.
    """
    iterators = [iter(run) for run in sorted_runs]
    heads = [next(iterator, None) for iterator in iterators]
    if not (k := len(iterators)):
        return

    def precedes(i: int, j: int) -> bool:
        if heads[i] is None or heads[j] is None:
            return heads[j] is None
        return heads[i] <= heads[j] if i < j else heads[i] < heads[j]

    # Node n has children 2n and 2n + 1, and run r is leaf k + r.
    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = k + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]


def build_index(
    captures: DataFrame, output_dir: str, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Sort ``captures`` by :func:`url_key` and time, write them to a new ``output_dir``, and return the index.

    The input needs ``url``, ``captured_at``, ``record_id``, ``archive`` and ``offset`` columns. The last three
    break ties, in that order, and null timestamps sort first. The result adds ``url_key``, ``position`` (the
    global row number) and ``capture_no`` (the row number within that key). Both numbers are zero-based.
    Duplicate rows are preserved.

    Each task sorts its partition into a run, which is split at sampled keys into ranges of about
    ``range_captures`` rows. One task per range merges that range's slices of all runs and writes them in order
    to ``key_range=N``. A URL's captures may span several ranges, so they need not fit in a single task.
    """
    padded_offset = lpad(col("offset").cast("string"), 20, "0")
    parts = [
        col("url_key"),
        col("captured_at").cast("string"),
        col("record_id"),
        col("archive"),
        padded_offset,
    ]
    sort_key = array_join(array(*parts), " ", null_replacement="")
    keyed = captures.withColumn("url_key", url_key("url")).select(
        sort_key.alias("key"), struct("*").alias("row")
    )

    with SavedCopy(keyed) as entries:
        pieces_schema = (
            StructType()
            .add("key_range", "long")
            .add("piece", ArrayType(entries.schema))
        )
        position_fields = StructType.fromDDL("place long, visit long, key_range long")
        index_schema = StructType([entries.schema["row"], *position_fields])
        splitters = captures.sparkSession.sparkContext.broadcast(
            _sample_range_bounds(entries, range_captures)
        )
        pieces = entries.sortWithinPartitions("key").mapInArrow(
            lambda batches: map(partial(_split_run_by_range, splitters.value), batches),
            pieces_schema,
        )
        merged = pieces.groupBy("key_range").applyInArrow(_merge_range, index_schema)
        merged.sortWithinPartitions("key_range", "place").write.partitionBy(
            "key_range"
        ).parquet(output_dir)
    return _with_history(
        captures.sparkSession.read.schema(index_schema).parquet(output_dir)
    )


def _sample_range_bounds(entries: DataFrame, range_captures: int) -> list[str]:
    """Sample the lower bound of every range except the first. Collects about one key per range to the driver."""
    total = entries.count()
    n_ranges = max(math.ceil(total / range_captures), shuffle_partitions(entries))
    sample = (
        entries.select("key")
        .filter(uniform_hash("key") * total < n_ranges * _SAMPLES_PER_RANGE)
        .orderBy("key")
    )
    bounds = sample.filter(monotonically_increasing_id() % _SAMPLES_PER_RANGE == 0)
    return sorted(set(bounds.toArrow()["key"].to_pylist()))[1:]


def _split_run_by_range(splitters: list[str], run: pa.RecordBatch) -> pa.RecordBatch:
    """Split a sorted run into one row per key range it overlaps, preserving the order of its entries."""
    key_range = np.fromiter(
        map(partial(bisect_right, splitters), run["key"].to_pylist()), np.int64
    )
    starts, _ = runs(key_range)
    pieces = pa.ListArray.from_arrays(
        np.append(starts, len(run)).astype(np.int32), run.to_struct_array()
    )
    return pa.record_batch({"key_range": key_range[starts], "piece": pieces})


def _merge_range(pieces: pa.Table) -> pa.Table:
    """Merge one range's sorted slices and number its rows, overall (``place``) and per URL key (``visit``)."""
    list_array = pieces["piece"].combine_chunks()
    entries = list_array.flatten()
    ends = np.cumsum(list_array.value_lengths().to_numpy()).tolist()
    keys = entries.field("key").to_pylist()
    sorted_runs = [
        zip(keys[start:end], range(start, end)) for start, end in zip([0, *ends], ends)
    ]
    rows = entries.field("row").take(
        [entry_idx for _, entry_idx in merge_runs(sorted_runs)]
    )
    positions = np.arange(len(rows))
    capture_numbers = positions - np.repeat(
        *runs(rows.field("url_key").to_numpy(zero_copy_only=False))
    )
    key_range = pa.repeat(pieces["key_range"][0], len(rows))
    return pa.table(
        {
            "row": rows,
            "place": positions,
            "visit": capture_numbers,
            "key_range": key_range,
        }
    )


def _with_history(index: DataFrame) -> DataFrame:
    """Convert per-range row numbers to global ``position`` and ``capture_no``, collecting one summary per range."""
    summaries = index.groupBy("key_range").agg(
        count("*"),
        F.min("row.url_key"),
        F.max("row.url_key"),
        max_by("visit", "place") + 1,
    )
    position_offsets, capture_offsets = [], []
    total, prev_key, prev_key_count = 0, None, 0
    for _, size, first_key, last_key, last_key_count in sorted(summaries.collect()):
        position_offsets.append(total)
        capture_offsets.append(prev_key_count if first_key == prev_key else 0)
        prev_key_count = last_key_count + (
            prev_key_count if last_key == prev_key else 0
        )
        total, prev_key = total + size, last_key

    def get_range_offset(offsets: list[int]) -> Column:
        return numeric_array_literal(offsets)[col("key_range").cast("int")].cast("long")

    # Only the first URL key in a range can have captures in an earlier range.
    capture_offset = when(
        col("visit") == col("place"), get_range_offset(capture_offsets)
    ).otherwise(0)
    row = col("row").withField(
        "position", col("place") + get_range_offset(position_offsets)
    )
    return index.select(
        row.withField("capture_no", col("visit") + capture_offset).alias("row")
    ).select("row.*")
