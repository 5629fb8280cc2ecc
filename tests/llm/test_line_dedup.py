"""Tests for fuzzy line deduplication against a brute-force, all-pairs reference implementation."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq

from skyledger.llm import queries
from skyledger.llm.line_dedup import dedup_lines
from skyledger.llm.minhash import MinHash
from tests.llm.corpus import (
    documents,
    are_conflicting_columns_preserved,
    reference_connected_components,
    make_edge_case_rows,
    make_random_text,
)


def shingles(line):
    return {line[start : start + 7] for start in range(max(len(line) - 6, 1))}


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def reference_line_dedup(texts):
    """Deduplicate lines across texts, keeping blank lines and the first line of each near-duplicate cluster."""
    first_positions = {}
    for doc_id, text in sorted(texts.items()):
        for line_no, line in enumerate(text.split("\n")):
            first_positions.setdefault(line.strip(), (doc_id, line_no))
    shingle_sets = {pos: shingles(line) for line, pos in first_positions.items()}
    pairs = combinations(
        sorted(shingle_sets, key=lambda pos: len(shingle_sets[pos])), 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a]) >= 4 * len(shingle_sets[b])
        and jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    roots = set(reference_connected_components(shingle_sets, edges).values())
    return {
        doc_id: "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if (doc_id, i) in roots or not line.strip()
        )
        for doc_id, text in texts.items()
    }


def apply_random_edits(line, num_edits, rng):
    chars = list(line)
    for pos in rng.sample(range(len(line)), num_edits):
        chars[pos] = rng.choice("XYZ")
    return "".join(chars)


def test_keeps_first_line_of_each_cluster(spark):
    line = make_random_text(1, 20)
    other_line = make_random_text(2, 20)
    texts = [
        f"{line}\n\nok",
        f"{other_line}\n  {line}!\r\n\nok\nOk\n{other_line}",
        line,
    ]
    rows = sorted(dedup_lines(documents(spark, texts)).collect())
    assert [row.text for row in rows] == [texts[0], f"{other_line}\n\nOk", ""]
    assert [row.removed_lines for row in rows] == [
        [],
        [(1, 0, 0), (3, 0, 2), (5, 1, 0)],
        [(0, 0, 0)],
    ]


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    chars = "".join(map(chr, range(0x4E00, 0x5000)))
    at_threshold = chars[:106]
    below_threshold = chars[110:216]
    chain = chars[220:]
    texts = [
        at_threshold,
        at_threshold[:86],
        below_threshold,
        below_threshold[:85],
        chain[:106],
        chain[16:122],
        chain[8:114],
    ]
    assert [jaccard(shingles(texts[n]), shingles(texts[n + 1])) for n in (0, 2)] == [
        0.8,
        0.79,
    ]
    assert jaccard(shingles(texts[4]), shingles(texts[5])) < 0.8
    rows = sorted(dedup_lines(documents(spark, texts)).collect())
    assert [row.doc_id for row in rows if row.removed_lines] == [1, 5, 6]


def test_lsh_bands_achieve_expected_recall_at_threshold():
    rng, minhash = random.Random(4), MinHash()
    pairs = [
        (line, apply_random_edits(line, 3, rng))
        for line in (make_random_text(seed, 30)[:200] for seed in range(3000))
    ]
    threshold_pairs = [
        pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.81
    ]
    left_hashes, right_hashes = (
        minhash.band_hashes(list(lines)) for lines in zip(*threshold_pairs)
    )
    assert len(threshold_pairs) > 1500 and minhash.recall(0.8) > 0.999
    assert np.mean((left_hashes == right_hashes).any(axis=0)) > 0.997


def test_large_cluster_with_outliers_matches_brute_force(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        }
    )
    rng = random.Random(5)
    line = make_random_text(1, 40)
    texts = [
        apply_random_edits(line, rng.choice([1, 1, 2, 7]), rng) + "\nthe same footer"
        for _ in range(700)
    ]
    expected = reference_line_dedup(dict(enumerate(texts)))
    assert 50 < sum(map(bool, expected.values())) < 250
    assert {
        row.doc_id: row.text for row in dedup_lines(documents(spark, texts)).collect()
    } == expected


def test_deduplicated_lines_query_matches_brute_force(spark, tiny_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    }
    rows = queries.deduplicated_lines(spark, tiny_dir).collect()
    assert (
        {row.doc_id: row.text for row in rows} == reference_line_dedup(texts) != texts
    )


def test_edge_case_rows_without_shared_lines_are_unchanged(odd_docs):
    rows = dedup_lines(odd_docs.withColumn("removed_lines", odd_docs.lang)).collect()
    assert sorted((row[:5] for row in rows), key=repr) == sorted(
        make_edge_case_rows(), key=repr
    )
    assert are_conflicting_columns_preserved(rows) and all(
        row.removed_lines == [] for row in rows
    )


def test_empty_input_returns_no_rows(no_docs):
    assert dedup_lines(no_docs).collect() == []
