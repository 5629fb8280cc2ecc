"""Exact and near-duplicate line removal across a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from skyledger.functions.columns import evaluate_once
from skyledger.llm.batches import make_text_udf
from skyledger.llm.buckets import cluster_bucket_members
from skyledger.llm.frames import with_lookup_column, document_key
from skyledger.llm.minhash import MinHash, compute_node_ids, find_candidate_buckets
from skyledger.llm.union_find import with_component
from skyledger.operators.grouping import join_lookup
from skyledger.sources.scratch import SavedCopy

_WHITESPACE = " \t\r\f\v"

# Bytes of line text that count as one row of load when buckets are split into blocks.
_BYTES_PER_ROW = 4096


def dedup_lines(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate the lines of ``text`` across ``docs``, keeping the first line of each near-duplicate cluster.

    Lines are split on ``\\n`` and compared with surrounding ASCII whitespace stripped. Two lines match if
    they share a MinHash bucket and their exact Jaccard similarity meets the threshold. Clusters are the
    connected components of these matches, and each keeps the line with the lowest ``doc_id``, then the
    lowest line number. ``removed_lines`` lists the zero-based ``line_no`` of each removed line, with the
    ``kept_doc_id`` and ``kept_line_no`` of the line retained in its place.

    Blank lines are preserved, and lines shorter than a shingle match only exact duplicates. All rows are
    returned, and null text stays null. Rows with the same id and text are treated as one document and get
    the same result. Lines are never truncated, other columns pass through, and empty input gives empty output.
    Lines are identified by a 64-bit hash, with a per-line collision probability of (number of lines) / 2^64.
    """
    hash_lines = make_text_udf(
        lambda text: compute_node_ids(_split_lines(text)), "array<long>"
    )
    with (
        SavedCopy(
            docs.select(document_key().alias("key"), hash_lines("text").alias("nodes"))
        ) as hashed_docs,
        find_candidate_buckets(
            docs, _split_lines, _explode_lines(hashed_docs).count(), minhash
        ) as bucket_members,
        SavedCopy(
            _find_candidate_lines(_explode_lines(hashed_docs), bucket_members)
        ) as candidates,
        SavedCopy(_fetch_member_texts(docs, candidates)) as member_texts,
        cluster_bucket_members(
            bucket_members.join(member_texts, "node"), minhash.pair_test
        ) as links,
    ):
        removals = SavedCopy(
            _find_lines_to_remove(with_component(candidates, links))
        ).rows
    annotated_docs = with_lookup_column(docs, document_key(), removals, "removed_lines")
    removed = col("removed_lines")
    text = when(removed.isNull(), col("text")).otherwise(
        _remove_lines(col("text"), removed["line_no"])
    )
    return annotated_docs.withColumns(
        {"text": text, "removed_lines": coalesce(removed, array())}
    )


def _split_lines(text: str) -> list[str]:
    return [line.strip(_WHITESPACE) for line in text.split("\n")]


def _explode_lines(hashed_docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its document ``key``, ``line_no`` and hash (``node``)."""
    lines = hashed_docs.select("key", posexplode("nodes").alias("line_no", "node"))
    return lines.filter(col("node") != compute_node_ids([""]).item())


def _find_candidate_lines(lines: DataFrame, bucket_members: DataFrame) -> DataFrame:
    """Return the lines that have an exact duplicate or share a bucket. ``is_member`` flags the latter."""
    duplicates = (
        lines.groupBy("node")
        .count()
        .filter("count > 1")
        .select("node", lit(False).alias("is_member"))
    )
    by_node = duplicates.union(bucket_members.select("node", lit(True))).groupBy("node")
    return join_lookup(
        lines, by_node.agg(bool_or("is_member").alias("is_member")), ["node"]
    )


def _fetch_member_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``text`` and ``load`` of each ``node`` that shares a bucket, read from its first occurrence."""
    first_seen = (
        candidates.filter("is_member")
        .groupBy("node")
        .agg(F.min(struct("key", "line_no")).alias("place"))
    )
    lookup = first_seen.groupBy("place.key").agg(
        collect_list(struct("node", "place.line_no"))
    )
    matched_docs = with_lookup_column(
        docs.select("doc_id", "text"), document_key(), lookup, "wanted"
    ).filter(isnotnull("wanted"))
    extracted = transform(
        "wanted", lambda line: line.withField("text", col("lines")[line["line_no"]])
    )
    lines = matched_docs.select(
        "wanted", evaluate_once(split("text", "\n")).alias("lines")
    ).select(inline(extracted))
    load = ceil(octet_length("text") / _BYTES_PER_ROW)
    return lines.select(
        "node", btrim("text", lit(_WHITESPACE)).alias("text"), load.alias("load")
    )


def _find_lines_to_remove(lines: DataFrame) -> DataFrame:
    """Collect, per document ``key``, the lines that are not the first in their ``component``."""
    position = struct("key", "line_no")
    clusters = lines.groupBy("component").agg(
        F.min(position).alias("first"), count("*").alias("lines")
    )
    duplicates = join_lookup(lines, clusters.filter("lines > 1"), ["component"]).filter(
        position != col("first")
    )
    kept_cols = col("first.key.doc_id").alias("kept_doc_id"), col(
        "first.line_no"
    ).alias("kept_line_no")
    return duplicates.groupBy("key").agg(
        sort_array(collect_set(struct("line_no", *kept_cols))).alias("removed_lines")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda line_no: lines[line_no]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]
