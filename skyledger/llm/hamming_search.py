"""Exact nearest neighbour search over binary codes using incremental multi-index hashing.

Codes are split into m segments, each with its own hash table. Step t probes table t mod m for values that
differ from the query's segment in exactly t div m bits. Any code not seen after step t differs in more than
t bits, so a query terminates once its k-th best distance is at most t (Norouzi, Punjani and Fleet, "Fast
Exact Search in Hamming Space with Multi-Index Hashing", 2014).
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    get,
    inline,
    isnotnull,
    length,
    lit,
    lpad,
    nanvl,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from skyledger.functions.columns import ColumnOrName, as_column
from skyledger.operators.grouping import join_lookup
from skyledger.sources.scratch import SavedCopy

NEIGHBOURS = 10
SHARD_ROWS = 500_000
QUERY_BLOCK_ROWS = 100_000

_SEGMENT = np.dtype(np.uint16)
_SEGMENT_VALUES = 1 << 16

# Queries are batched so that the number of probes and candidates per step stays below this limit.
_CANDIDATE_BATCH_SIZE = 4_000_000

# Neighbours are packed as distance * _ROW_INDEX_RADIX + row index, so they sort by distance, then row.
_ROW_INDEX_RADIX = 1 << 32
_NO_NEIGHBOUR = np.iinfo(np.int64).max


def sign_code(vector: ColumnOrName) -> Column:
    """Quantize a vector to bytes with one bit per element, set if positive. Null or empty vectors return null."""
    vector = as_column(vector)

    def encode_hex_byte(start: Column) -> Column:
        bits = (
            when(nanvl(get(vector, start + bit), lit(0)) > 0, 128 >> bit).otherwise(0)
            for bit in range(8)
        )
        return lpad(F.hex(sum(bits)), 2, "0")

    starts = sequence(lit(0), size(vector) - 1, lit(8))
    return when(
        size(vector) > 0, unhex(array_join(transform(starts, encode_hex_byte), ""))
    )


def find_nearest_codes(
    queries: DataFrame,
    codes: DataFrame,
    k: int = NEIGHBOURS,
    shard_rows: int = SHARD_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours in ``codes``. Both inputs need an ``id`` and a binary ``code``.

    Returns ``query_id``, a one-based ``rank``, ``neighbour_id`` and the Hamming ``distance``. Ties go to the
    lower id, and a query present in ``codes`` matches itself. Only codes of equal length are compared, so there
    may be fewer than ``k`` results. Rows with a null id or a null or empty code are dropped, and duplicate rows
    count once. Other columns are ignored, and the result is empty if either input is empty.

    Codes are indexed in shards of about ``shard_rows`` rows. Each task searches one shard for one block of
    about ``query_block_rows`` queries, and the per-shard results are merged. To avoid pairwise comparison of
    duplicates, queries are deduplicated by code and only the ``k`` lowest ids per code are indexed. Neither
    optimization changes the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates = _first(k, _select_valid_codes(codes), "code", ["id"]).drop("rank")
    with SavedCopy(_select_valid_codes(queries)) as valid_queries, SavedCopy(
        candidates
    ) as indexed:
        query_codes = valid_queries.select("code").distinct()
        n_blocks = max(math.ceil(query_codes.count() / query_block_rows), 1)
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        n_shards = max(
            math.ceil(indexed.count() / shard_rows), math.ceil(parallelism / n_blocks)
        )
        by_block = _partition_and_replicate(
            query_codes, "block", n_blocks, "shard", n_shards
        )
        hits = by_block.cogroup(
            _partition_and_replicate(indexed, "shard", n_shards, "block", n_blocks)
        ).applyInArrow(
            lambda block, shard: _search_shard(block, shard, k),
            "code binary, neighbour_id long, distance int",
        )
        nearest = _first(k, hits, "code", ["distance", "neighbour_id"]).groupBy("code")
        neighbours = nearest.agg(
            collect_list(struct("rank", "neighbour_id", "distance")).alias("neighbours")
        )
        joined = join_lookup(valid_queries, neighbours, ["code"])
        return SavedCopy(
            joined.select(col("id").alias("query_id"), inline("neighbours"))
        ).rows


def _first(k: int, df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """Return the top ``k`` rows per key with their ``rank``. Each task shuffles at most ``k`` rows per key."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def _select_valid_codes(df: DataFrame) -> DataFrame:
    return (
        df.select(col("id").cast("long"), "code")
        .filter(isnotnull("id") & (length("code") > 0))
        .distinct()
    )


def _partition_and_replicate(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> GroupedData:
    """Hash ``df`` into ``n_buckets`` buckets and replicate each for cogrouping with every bucket of the other side."""
    replicated = df.select(
        "*",
        length("code").alias("code_bytes"),
        pmod(xxhash64(*df.columns), lit(n_buckets)).cast("int").alias(bucket_col),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
    )
    group_cols = ["code_bytes", "block", "shard"]
    # An explicit partition count stops Spark from coalescing these small but compute-heavy partitions.
    return replicated.repartition(2 * n_buckets * n_replicas, *group_cols).groupBy(
        *group_cols
    )


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("id")
    top_k = np.empty((0, k), np.int64)
    if len(queries) and len(shard):
        top_k = MultiIndex(_split_segments(shard["code"])).search(
            _split_segments(queries["code"]), k
        )
    query_idx, rank_idx = np.nonzero(top_k != _NO_NEIGHBOUR)
    distance, row_idx = np.divmod(top_k[query_idx, rank_idx], _ROW_INDEX_RADIX)
    columns = [
        queries["code"].take(query_idx),
        shard["id"].take(row_idx),
        distance.astype(np.int32),
    ]
    return pa.table(columns, ["code", "neighbour_id", "distance"])


def _split_segments(codes: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length codes to a matrix with one column per segment."""
    octets = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
        len(codes), -1
    )
    return np.pad(octets, [(0, 0), (0, -octets.shape[1] % _SEGMENT.itemsize)]).view(
        _SEGMENT
    )


class MultiIndex:
    """An index with one hash table per segment of ``codes``, mapping segment values to row indices."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._rows = [
            np.argsort(segment, kind="stable").astype(np.int32) for segment in codes.T
        ]
        self._sizes = [
            np.bincount(segment, minlength=_SEGMENT_VALUES).astype(np.int32)
            for segment in codes.T
        ]
        self._ends = [np.cumsum(sizes, dtype=np.int32) for sizes in self._sizes]
        values = np.arange(_SEGMENT_VALUES).astype(_SEGMENT)
        self._flips = [
            values[np.bitwise_count(values) == radius]
            for radius in range(8 * _SEGMENT.itemsize + 1)
        ]

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's ``k`` nearest rows (all rows if there are fewer), packed as distance * 2^32 + row."""
        batch_size = max(
            _CANDIDATE_BATCH_SIZE // max(len(self._codes), _SEGMENT_VALUES), 1
        )
        batches = (
            queries[start : start + batch_size]
            for start in range(0, len(queries), batch_size)
        )
        return np.vstack(
            [self._search_group(batch, min(k, len(self._codes))) for batch in batches]
        )

    def _search_group(self, queries: np.ndarray, k: int) -> np.ndarray:
        n_segments = self._codes.shape[1]
        top_k = np.full((len(queries), k), _NO_NEIGHBOUR)
        pending = np.arange(len(queries))
        for step in count():
            radius, segment = divmod(step, n_segments)
            query_idx, row_idx = self._probe(queries[pending, segment], segment, radius)
            query_idx = pending[query_idx]
            segment_dists = np.bitwise_count(queries[query_idx] ^ self._codes[row_idx])
            candidates = (
                segment_dists.sum(axis=1, dtype=np.int64) * _ROW_INDEX_RADIX + row_idx
            )
            closer = np.flatnonzero(candidates < top_k[query_idx, -1])
            first_seen_step = (
                segment_dists[closer].astype(np.int64) * n_segments
                + np.arange(n_segments)
            ).min(axis=1)
            unseen = closer[first_seen_step == step]
            top_k = _merge_top_k(top_k, query_idx[unseen], candidates[unseen])
            pending = pending[top_k[pending, -1] // _ROW_INDEX_RADIX > step]
            if not len(pending):
                return top_k

    def _probe(
        self, values: np.ndarray, segment: int, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (value index, row index) pairs at a Hamming distance of exactly ``radius`` in ``segment``."""
        probes = (values[:, None] ^ self._flips[radius]).ravel()
        occupied = np.flatnonzero(self._sizes[segment][probes])
        sizes = self._sizes[segment][probes[occupied]]
        ends = self._ends[segment][probes[occupied]]
        slots = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        return (
            np.repeat(occupied // len(self._flips[radius]), sizes),
            self._rows[segment][slots],
        )


def _merge_top_k(
    top_k: np.ndarray, query_idx: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Merge new ``neighbours`` into ``top_k``, keeping the k nearest per query in sorted order."""
    n_queries, k = top_k.shape
    query_idx = np.concatenate([np.repeat(np.arange(n_queries), k), query_idx])
    neighbours = np.concatenate([top_k.ravel(), neighbours])
    order = np.lexsort((neighbours, query_idx))
    starts = np.searchsorted(query_idx[order], np.arange(n_queries))
    return neighbours[order[starts[:, None] + np.arange(k)]]
