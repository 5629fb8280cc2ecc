"""MinHash LSH over character shingles: banded signatures, candidate buckets and exact Jaccard verification."""

import math
from collections.abc import Callable, Iterable, Iterator, Sized
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, pmod, shiftright

from skyledger.llm.batches import (
    slice_by_size,
    decode_texts,
    runs,
    slice_by_bytes,
    rebatch_by_key,
)
from skyledger.llm.buckets import PairTest
from skyledger.llm.words import combine_hashes, hash_values, rolling_hashes
from skyledger.operators.grouping import join_lookup, shuffle_partitions
from skyledger.sources.scratch import SavedCopy

# One entry per band and text. A bucket is identified by the entry's key and its cell (logical partition).
_ENTRY_DTYPE = np.dtype([("key", "<u4"), ("node", "<i8")])
_ENTRIES_PER_CELL = 500_000

# Buckets with more entries than this in one batch are salted to limit skew.
_HOT_BUCKET_THRESHOLD = 8

# Bytes of input text whose entries are packed together.
_PACKED_BYTES = 4 << 20

# Characters are hashed in chunks small enough to fit in the CPU cache.
_CHUNK_CHARS = 120_000

_BITMAP_BITS = 2048


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH that matches texts whose ``shingle_chars``-character shingle sets meet a Jaccard ``threshold``.

    The default banding has 99.93% recall at the threshold and 99.999% at a similarity of 0.85.
    """

    shingle_chars: int = 7
    threshold: float = 0.8
    bands: int = 24
    band_rows: int = 6

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with the given similarity share a bucket."""
        return 1 - (1 - similarity**self.band_rows) ** self.bands

    def band_hashes(self, texts: list[str]) -> np.ndarray:
        """Return a (bands, texts) matrix of hashes. Every text must be at least one shingle long."""
        shingles, starts = self._shingle_hashes(texts)
        multipliers = (
            hash_values(
                b"%d" % row for row in range(self.bands * self.band_rows)
            ).astype(np.uint32)
            | 1
        )
        signatures = np.empty((len(multipliers), len(texts)), np.uint32)
        permuted = np.empty_like(shingles)
        for multiplier, min_hashes in zip(multipliers, signatures):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts, out=min_hashes
            )
        band_numbers = np.arange(self.bands, dtype=np.uint64)[:, None]
        return combine_hashes(
            [band_numbers, *signatures.reshape(self.band_rows, self.bands, -1)]
        )

    def _shingle_hashes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit shingle hashes of all texts and each text's start offset."""
        code_points = _to_code_points(texts)
        hashes = np.ones(len(code_points) - self.shingle_chars + 1, np.uint32)
        for shift in range(self.shingle_chars):
            hashes += code_points[shift : shift + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
            hashes ^= hashes >> 15
        starts = np.cumsum([0, *map(len, texts[:-1])])
        cross_boundary = starts[1:, None] - np.arange(1, self.shingle_chars)
        return np.delete(hashes, cross_boundary.ravel()), starts - np.arange(
            len(texts)
        ) * (self.shingle_chars - 1)

    def pair_test(self, members: pa.Table) -> PairTest:
        """Build an exact Jaccard similarity test over the members' ``text``, using 64-bit shingle hashes.

        Each shingle flips one bit of its text's bitmap, so the Hamming distance between two bitmaps is a lower
        bound on the size of the sets' symmetric difference. This prunes most dissimilar pairs with no false negatives.
        """
        _, first_rows, text_ids = np.unique(
            members["node"].to_numpy(), return_index=True, return_inverse=True
        )
        texts = decode_texts(members["text"].take(first_rows))
        sets = [
            shingles
            for chunk in _split_chunks(texts)
            for shingles in self._shingle_sets(chunk)
        ]
        sizes = np.array(list(map(len, sets)))
        bitmaps = np.vstack(list(map(_build_bitmaps, _split_chunks(sets))))

        def meets_threshold(total: np.ndarray, diff_size: np.ndarray) -> np.ndarray:
            return (total - diff_size) / (total + diff_size) >= self.threshold

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            left, right = text_ids[left], text_ids[right]
            total = sizes[left] + sizes[right]
            is_match = meets_threshold(
                total,
                np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
                    axis=1, dtype=np.int64
                ),
            )
            overlaps = [
                _intersection_size(sets[i], sets[j])
                for i, j in zip(left[is_match], right[is_match])
            ]
            is_match[is_match] = meets_threshold(
                total[is_match], total[is_match] - 2 * np.array(overlaps, np.int64)
            )
            return is_match

        return verify_pairs

    def _shingle_sets(self, texts: list[str]) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        hashes = rolling_hashes(_to_code_points(texts), self.shingle_chars)
        starts = np.cumsum([0, *map(len, texts)]).tolist()
        text_slices = [
            slice(start, end - self.shingle_chars + 1)
            for start, end in pairwise(starts)
        ]
        for text_slice in text_slices:
            hashes[text_slice].sort()
        is_first = np.append(True, hashes[1:] != hashes[:-1])
        is_first[starts[:-1]] = True
        return [hashes[text_slice][is_first[text_slice]] for text_slice in text_slices]


def _to_code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def _split_chunks(items: list[Sized]) -> list[list]:
    return [
        items[rows]
        for rows in slice_by_size(np.array(list(map(len, items))), _CHUNK_CHARS)
    ]


def _build_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    flip_counts = np.zeros(len(sets) * _BITMAP_BITS, np.uint8)
    offsets = np.repeat(np.arange(len(sets)) * _BITMAP_BITS, list(map(len, sets)))
    np.add.at(
        flip_counts,
        offsets + (np.concatenate(sets).view(np.int64) & _BITMAP_BITS - 1),
        np.uint8(1),
    )
    return np.packbits(flip_counts & 1).view(np.uint64).reshape(len(sets), -1)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.concatenate([left, right])
    merged.sort(kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])


def compute_node_ids(texts: Iterable[str]) -> np.ndarray:
    """Hash each text to a 64-bit node id."""
    return hash_values(map(str.encode, texts)).view(np.int64)


def find_candidate_buckets(
    docs: DataFrame,
    split: Callable[[str], list[str]],
    num_segments: int,
    minhash: MinHash,
) -> SavedCopy:
    """Return the ``bucket`` and ``node`` of each member of the LSH buckets with at least two distinct nodes.

    Members are the text segments produced by ``split``, identified by :func:`compute_node_ids`;
    ``num_segments`` is their approximate count. Almost all buckets are singletons, so entries are packed into
    12 bytes each and shuffled into cells small enough to sort in memory. Buckets with identical members are
    deduplicated.
    """
    num_partitions = shuffle_partitions(docs)
    num_cells = max(
        4 * num_partitions, math.ceil(num_segments * minhash.bands / _ENTRIES_PER_CELL)
    )

    def hash_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], _PACKED_BYTES)
        ):
            distinct_segments = dict.fromkeys(
                segment for text in decode_texts(texts) for segment in split(text)
            )
            if segments := [
                segment
                for segment in distinct_segments
                if len(segment) >= minhash.shingle_chars
            ]:
                buckets = np.hstack(
                    list(map(minhash.band_hashes, _split_chunks(segments)))
                ).ravel() % (num_cells << 32)
                yield from _pack_entries(
                    buckets.view(np.int64),
                    np.tile(compute_node_ids(segments), minhash.bands),
                )

    packed = docs.select("text").mapInArrow(
        hash_and_pack, "address long, entries binary"
    )
    # Assign cells round-robin: they are evenly sized and few per partition, so hash partitioning would cause skew.
    partition_id = pmod(
        shiftright("address", 32) + col("address") % 2**32, lit(num_partitions)
    ).cast("int")
    partitioned = packed.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("address")
    with SavedCopy(
        partitioned.mapInArrow(
            _find_colliding_entries, "bucket long, node long"
        ).distinct()
    ) as members:
        fingerprints = members.groupBy("bucket").agg(bit_xor("node").alias("content"))
        distinct_buckets = fingerprints.groupBy("content").agg(
            F.min("bucket").alias("bucket")
        )
        return SavedCopy(join_lookup(members, distinct_buckets, ["bucket"], "semi"))


def _pack_entries(buckets: np.ndarray, nodes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pack entries into one row per cell and salt.

    A hot bucket sends one entry to its unsalted address and all of its entries to a salted address.
    """
    order = np.argsort(buckets)
    buckets, nodes = buckets[order], nodes[order]
    starts, sizes = runs(buckets)
    is_hot = np.repeat(sizes > _HOT_BUCKET_THRESHOLD, sizes)
    emit_unsalted = ~is_hot
    emit_unsalted[starts] = True
    batch_salt = 1 + int(nodes.sum()) % 2**30
    for mask, salt in ((emit_unsalted, 0), (is_hot, batch_salt)):
        entries = np.rec.fromarrays(
            [buckets[mask].astype(np.uint32), nodes[mask]], _ENTRY_DTYPE
        ).tobytes()
        cell_ids = buckets[mask] >> 32
        cell_starts, _ = runs(cell_ids)
        offsets = (
            np.append(cell_starts, len(cell_ids)).astype(np.int32)
            * _ENTRY_DTYPE.itemsize
        )
        packed = pa.Array.from_buffers(
            pa.binary(),
            len(cell_starts),
            [None, pa.py_buffer(offsets), pa.py_buffer(entries)],
        )
        yield pa.record_batch(
            {"address": salt << 32 | cell_ids[cell_starts], "entries": packed}
        )


def _find_colliding_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "address"):
        entries = np.frombuffer(b"".join(batch["entries"].to_pylist()), _ENTRY_DTYPE)
        counts = pc.binary_length(batch["entries"]).to_numpy() // _ENTRY_DTYPE.itemsize
        cell_ids = batch["address"].to_numpy() & 0xFFFFFFFF
        buckets = np.repeat(cell_ids << 32, counts) | entries["key"]
        order = np.argsort(buckets)
        buckets = buckets[order]
        nodes = entries["node"][order]
        starts, sizes = runs(buckets)
        has_collision = np.repeat(
            np.minimum.reduceat(nodes, starts) != np.maximum.reduceat(nodes, starts),
            sizes,
        )
        yield pa.record_batch(
            {"bucket": buckets[has_collision], "node": nodes[has_collision]}
        )
