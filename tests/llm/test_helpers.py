"""Tests for batching, row numbering, union-find and bucket clustering."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skyledger.llm.batches import make_text_udf, rebatch_by_key
from skyledger.llm.buckets import cluster_bucket_members
from skyledger.llm.frames import with_row_number
from skyledger.llm.union_find import EDGE_SCHEMA, DisjointSet, find_connected_components
from skyledger.llm.words import find_token_spans, tokenize
from tests.llm.corpus import reference_connected_components, table


def expected_component_edges(nodes, edges):
    return sorted(
        (node, root)
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    )


@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 4))
def test_rebatch_by_key_preserves_rows_and_never_splits_a_key(keys, batch_rows):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    groups = [group["key"].to_pylist() for group in rebatch_by_key(batches, "key")]
    assert [key for group in groups for key in group] == keys
    assert sum(len(set(group)) for group in groups) == len(set(keys))


@given(st.text())
def test_token_spans_match_tokens(text):
    assert [
        text[start:end].encode().lower() for start, end in find_token_spans(text)
    ] == tokenize(text)


def test_text_udf_receives_null_and_invalid_utf8_as_strings(spark):
    texts_df = spark.sql("VALUES (CAST(X'61FF' AS string)), (NULL) AS texts(text)")
    rows = texts_df.select(make_text_udf(ascii, "string")("text")).collect()
    assert [text for (text,) in rows] == ["'a\\ufffd'", "''"]


def test_row_numbers_are_contiguous_across_range_buckets(spark):
    df = spark.range(300).selectExpr(
        "id", "if(id < 200, NULL, id % 2) AS team", "id * 7 % 50 / 50 AS at"
    )
    numbered_rows = with_row_number(
        df, "no", col("team"), col("at"), [col("id")]
    ).collect()
    for team in (None, 0, 1):
        team_rows = sorted(
            (row for row in numbered_rows if row.team == team),
            key=lambda row: (row.at, row.id),
        )
        assert [row.no for row in team_rows] == list(range(200 if team is None else 50))


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_disjoint_set_finds_connected_components(edges):
    disjoint_set = DisjointSet(np.arange(20))
    disjoint_set.union(*np.array(edges).T)
    assert list(
        zip(*disjoint_set.links().to_pydict().values())
    ) == expected_component_edges(range(20), edges)


def test_finds_components_of_long_chain_and_large_star_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain = random.Random(1).sample(range(400), 400)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (2000, leaf) for leaf in range(1000, 1300)
    ]
    with find_connected_components(table(spark, EDGE_SCHEMA, edges)) as components_df:
        assert sorted(components_df.collect()) == expected_component_edges(
            [*chain, 2000, *range(1000, 1300)], edges
        )


def test_splitting_buckets_into_blocks_preserves_connectivity(spark):
    rng = random.Random(2)
    nodes = [*range(40), *rng.sample(range(50, 900), 110)]
    members = [(0, node, 1) for node in nodes] + [
        (1, 5000, 1),
        (1, 5001, 40),
        (2, 5002, 1),
    ]

    def make_verifier(rows):
        node_ids = rows["node"].to_numpy()
        return (
            lambda left_indices, right_indices: abs(
                node_ids[left_indices] - node_ids[right_indices]
            )
            <= 5
        )

    edges = [
        (src, dst) for src, dst in combinations(nodes, 2) if abs(src - dst) <= 5
    ] + [(5000, 5001)]
    with cluster_bucket_members(
        table(spark, "bucket long, node long, load int", members),
        make_verifier,
        block_rows=16,
    ) as components_df:
        assert sorted(components_df.collect()) == expected_component_edges(
            [*nodes, 5000, 5001], edges
        )
