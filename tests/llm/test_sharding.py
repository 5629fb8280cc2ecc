"""Tests for k-d tree sharding."""

import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from skyledger.llm import queries
from skyledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    are_conflicting_columns_preserved,
    make_edge_case_rows,
    table,
)


def group_by_shard(rows):
    """Group rows by shard, asserting that each shard's slots are contiguous from 0."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_document_shards_query_balances_bytes_across_forty_shards(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    rows = queries.document_shards(spark, data_dir).collect()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted(row[:4] for row in rows) == expected
    sizes = {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in group_by_shard(rows).items()
    }
    assert sorted(sizes) == list(range(40))
    assert all(
        abs(size - sum(sizes.values()) / 40) <= max(row.size for row in rows)
        for size in sizes.values()
    )


def test_splits_at_byte_weighted_median(spark):
    rows = [
        (n, "x" * (size - 16), "en", "web", n)
        for n, size in enumerate([100, 100, 100, 100, 100, 100, 600])
    ]
    sharded_docs = assign_shards(
        table(spark, DOCUMENTS_SCHEMA, rows), ["lang", "n_chars"], target_bytes=600
    )
    assert [row.shard for row in sorted(sharded_docs.collect())] == [
        0,
        0,
        0,
        0,
        0,
        0,
        1,
    ]


def test_splits_each_node_along_its_widest_dimension(spark):
    left = [(0, y) for y in (0, 10, 100, 1000)]
    right = [(x, 5 + x % 2) for x in (10, 101, 300, 1001)]
    docs = table(
        spark,
        "doc_id long, text string, x int, y int",
        [(n, "", *point) for n, point in enumerate(left + right)],
    )
    assert [
        row.shard for row in sorted(assign_shards(docs, ["x", "y"], 4).collect())
    ] == [0, 0, 1, 1, 2, 2, 3, 3]


def test_skewed_duplicates_are_sharded_evenly_and_independently_of_partitioning(
    spark, configure
):
    rng = random.Random(7)
    rows = [(n, "copy" * 10, "en", "hot", 40) for n in range(1500)]
    rows += [
        (n, "x" * rng.randint(0, 80), "en", f"s{n % 9}", n % 80)
        for n in range(1500, 3000)
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    baseline = sorted(assign_shards(docs, queries.SHARD_DIMENSIONS, 7).collect())
    sizes = [
        sum(len(row.text) + 16 for row in shard_rows)
        for shard_rows in group_by_shard(baseline).values()
    ]
    assert len(sizes) == 7 and max(sizes) < 1.01 * min(sizes)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        sorted(
            assign_shards(docs.repartition(3), queries.SHARD_DIMENSIONS, 7).collect()
        )
        == baseline
    )


def test_edge_case_rows_are_assigned_slots_and_written_in_order(
    spark, odd_docs, tmp_path
):
    non_finite_col = expr(
        "CASE doc_id WHEN 1 THEN double('nan') WHEN 2 THEN double('inf') WHEN 3 THEN double('-inf') END"
    )
    stale_cols = dict.fromkeys(["shard", "slot"], lit("old"))
    docs = odd_docs.withColumns(
        {**stale_cols, "x": non_finite_col, "y": lit(None).cast("int")}
    )
    sharded_docs = assign_shards(docs, ["source", "n_chars", "x", "y"], 16)
    rows = sharded_docs.collect()
    assert sorted((row[:5] for row in rows), key=repr) == sorted(
        make_edge_case_rows(), key=repr
    ) and are_conflicting_columns_preserved(rows)
    assert set(group_by_shard(rows)) <= set(range(16))
    write_shards(sharded_docs, str(tmp_path / "shards"))
    for shard, shard_rows in group_by_shard(rows).items():
        [part_file] = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        assert pq.read_table(part_file, columns=["slot"])["slot"].to_pylist() == list(
            range(len(shard_rows))
        )


def test_empty_input_returns_no_shards(no_docs):
    assert (
        assign_shards(no_docs, ["source"], 4).collect()
        == assign_shards(no_docs, ["n_chars"]).collect()
        == []
    )
    with pytest.raises(ValueError, match="positive"):
        assign_shards(no_docs, ["source"], 0)
