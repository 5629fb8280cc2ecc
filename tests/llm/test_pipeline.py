"""Tests for the corpus pipeline. The injected documents are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from skyledger.llm import queries
from skyledger.sources.scratch import SavedCopy
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    are_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)

COPY, NEAR_COPY, LEAK, JUNK = range(9000, 9004)


def iter_stage_results(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = SavedCopy(stage(spark, docs, data_dir)).rows
        yield docs


@pytest.fixture(scope="module")
def planted(spark, tiny_dir):
    """Realistic documents plus an exact duplicate, a near-duplicate, a benchmark leak and a low-quality document."""
    docs = queries.read_table(spark, tiny_dir, "documents")
    high_quality_docs = docs.join(
        queries.read_table(spark, tiny_dir, "labels").filter("quality = 1"), "doc_id"
    )
    original = high_quality_docs.orderBy(high_quality_docs.n_chars.desc()).first().text
    benchmark_text = queries.read_table(spark, tiny_dir, "benchmark").first().text
    texts = [
        original,
        f"{original} Again.",
        f"{benchmark_text} {original[:900]}",
        "!! ".join(original.upper().split()),
    ]
    return docs.union(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [(n, text, "en", "src1", 0) for n, text in enumerate(texts, COPY)],
        )
    )


def test_each_stage_processes_previous_stage_output(spark, planted, tiny_dir):
    results = list(iter_stage_results(spark, planted, tiny_dir))
    assert [result.columns for result in results] == [planted.columns] * 4 + [
        [*planted.columns, "shard", "slot"]
    ]
    filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in result.collect()) for result in results
    )
    assert JUNK not in filtered and len(filtered) > 0.75 * planted.count()
    assert {COPY, NEAR_COPY} <= set(filtered - deduplicated) and len(
        deduplicated
    ) > 0.85 * len(filtered)
    assert LEAK in deduplicated - decontaminated and len(decontaminated) > 0.9 * len(
        deduplicated
    )
    assert set(mixed) < set(decontaminated) and set(mixed.values()) == {1, 2, 3}
    assert sharded == mixed


def test_end_to_end_run_assigns_contiguous_slots_in_every_shard(spark, data_dir):
    assignments = sorted(
        corpus_pipeline.run(spark, data_dir).select("shard", "slot").collect()
    )
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert len(shard_sizes) == 40 and assignments == [
        (shard, slot) for shard in range(40) for slot in range(shard_sizes[shard])
    ]


def test_every_stage_handles_edge_case_rows(spark, odd_docs, planted, tiny_dir):
    for _, stage in corpus_pipeline.STAGES:
        result = stage(
            spark, odd_docs.union(with_conflicting_columns(planted)), tiny_dir
        )
        rows = result.collect()
        assert (
            rows
            and are_conflicting_columns_preserved(rows)
            and result.columns[: len(odd_docs.columns)] == odd_docs.columns
        )


def test_every_stage_handles_empty_input(spark, no_docs, tiny_dir):
    assert [
        result.count() for result in iter_stage_results(spark, no_docs, tiny_dir)
    ] == [0] * 5
