"""SimHash near-duplicate detection, using the pigeonring principle to generate and prune candidates.

Split a fingerprint into a ring of m segments. If two fingerprints differ in at most d bits, the ring has a
start from which every chain of l consecutive segments differs in at most l * d / m bits (Qin and Xiao,
"Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from skyledger.functions.columns import ColumnOrName
from skyledger.llm.batches import make_text_udf
from skyledger.llm.buckets import PairTest, cluster_bucket_members
from skyledger.llm.frames import document_key
from skyledger.llm.union_find import with_component
from skyledger.llm.words import hash_values
from skyledger.operators.grouping import first_per_key, join_lookup
from skyledger.sources.scratch import SavedCopy

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_MIN_KEYED_CHAIN_LENGTH = 3
_HASH_BATCH_SIZE = 1 << 16


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash as a long. A bit is set if it is set in over half the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text without words has the fingerprint 0.
    """
    return make_text_udf(partial(_fingerprint, shingle_words), "long")(text)


def _fingerprint(shingle_words: int, text: str) -> int:
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = hash_values(map(b" ".join, shingles)).astype(">u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


@dataclass(frozen=True)
class SegmentRing:
    """A ring of ``max_distance + 1`` fingerprint segments. A chain of l segments may differ in up to l - 1 bits."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < BITS // 2:
            raise ValueError(f"max_distance must be from 0 to {BITS // 2 - 1}")

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the Hamming distance allowed in a chain of ``length`` segments: its share of ``max_distance``."""
        return length * self.max_distance // self.segments

    def halves(self, start: int, length: int) -> list[int]:
        """Return the bit masks for both halves of each segment in a chain, in order."""
        num_halves = 2 * self.segments
        indices = (
            index % num_halves for index in range(2 * start, 2 * (start + length))
        )
        return [
            (1 << BITS * (index + 1) // num_halves) - (1 << BITS * index // num_halves)
            for index in indices
        ]

    def key_masks(self, start: int, length: int) -> list[int]:
        """Return masks such that a pair matches on at least one if every prefix of the chain is within budget.

        Each mask excludes the half-segments covering one allowed placement of the differing bits. This turns the
        chain into an equi-join key, far longer than the single segment given by the pigeonhole principle.
        """
        half_masks = self.halves(start, length)
        return [
            sum(half_masks) - sum(half_masks[index] for index in excluded)
            for excluded in combinations(range(len(half_masks)), self.budget(length))
            if all(
                distance <= self.budget(index // 2 + 1)
                for distance, index in enumerate(excluded, 1)
            )
        ]

    def keyed_length(self, num_fingerprints: int) -> int:
        """Return the shortest chain length whose key space covers ``num_fingerprints``, or the full ring length."""
        lengths = range(_MIN_KEYED_CHAIN_LENGTH, self.segments)
        return next(
            (
                n
                for n in lengths
                if num_fingerprints <= 2 ** self.key_masks(0, n)[0].bit_count()
            ),
            self.segments,
        )

    def pair_test(self, members: pa.Table) -> PairTest:
        """Build a predicate that prunes pairs along the chain from ``start``, then checks the full Hamming distance."""
        fingerprints = members["node"].to_numpy().view(np.uint64)
        starts = members["start"].to_numpy()
        chain_masks = {
            length: np.array(
                [sum(self.halves(start, length)) for start in range(self.segments)],
                np.uint64,
            )
            for length in range(1, self.segments)
        }

        def are_near_duplicates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            diff_bits = fingerprints[left] ^ fingerprints[right]
            candidates = np.arange(len(left))
            for length, masks in chain_masks.items():
                chain_diff_bits = (
                    diff_bits[candidates] & masks[starts[left[candidates]]]
                )
                candidates = candidates[
                    np.bitwise_count(chain_diff_bits) <= self.budget(length)
                ]
            is_match = np.zeros(len(left), bool)
            is_match[candidates] = (
                np.bitwise_count(diff_bits[candidates]) <= self.max_distance
            )
            return is_match

        return are_near_duplicates


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, keyed_length: int | None = None
) -> SavedCopy:
    """Cluster the fingerprints in ``node`` within Hamming distance ``max_distance``, with no false negatives.

    Fingerprints are deduplicated before indexing. ``keyed_length`` is the number of chain segments in the shuffle
    key. It affects only performance, and by default grows with the row count to keep buckets small.
    """
    ring = SegmentRing(max_distance)
    length = keyed_length or ring.keyed_length(fingerprints.count())
    masks = [
        (start, mask)
        for start in range(ring.segments)
        for mask in ring.key_masks(start, length)
    ]
    mask_exprs = (
        f"struct({start} AS start, {np.uint64(mask).view(np.int64)}L AS mask)"
        for start, mask in masks
    )
    exploded = (
        fingerprints.select("node")
        .distinct()
        .selectExpr("node", f"inline(array({', '.join(mask_exprs)}))")
    )
    bucket = xxhash64("start", "mask", col("node").bitwiseAND(col("mask")))
    return cluster_bucket_members(
        exploded.select(bucket.alias("bucket"), "node", "start", lit(1).alias("load")),
        ring.pair_test,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its group.

    Grouping is transitive. Texts are never truncated, and all null, empty or blank texts form one group.
    Duplicate rows are preserved, and a group with only null ids has a null ``component_id``.
    Other columns are ignored, and empty input produces empty output.
    """
    return _group_documents(docs, shingle_words, max_distance).select(
        "key.doc_id",
        col("node").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, the one with the lowest id, from each group in :func:`find_near_duplicate_groups`.

    Ties are broken by a hash of the text, then by a hash of the other columns. All columns pass through.
    """
    canonical_keys = (
        _group_documents(docs, shingle_words, max_distance)
        .filter("key = first")
        .select("key")
    )
    # Cast to the saved key's exact type so that the join reuses the deduplication shuffle.
    keyed_docs = docs.select(
        struct("*").alias("row"),
        document_key().cast(canonical_keys.schema["key"].dataType).alias("key"),
    )
    tie_breaker = xxhash64(col("row").dropFields("text").cast("string"))
    return (
        first_per_key(keyed_docs, ["key"], [tie_breaker])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``key``, its fingerprint as ``node``, and its group's minimum key as ``first``."""
    with (
        SavedCopy(
            docs.select(
                document_key().alias("key"),
                fingerprint("text", shingle_words).alias("node"),
            )
        ) as fingerprints,
        cluster_fingerprints(fingerprints, max_distance) as edges,
    ):
        labelled = with_component(fingerprints, edges)
        canonical_keys = labelled.groupBy("component").agg(F.min("key").alias("first"))
        return SavedCopy(
            join_lookup(labelled, canonical_keys, ["component"]).drop("component")
        ).rows
