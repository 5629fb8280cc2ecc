"""Tests for mixing sources according to target weights."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from skyledger.llm import queries
from skyledger.llm.mixing import assign_cyclic_weights, plan_mix
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    are_conflicting_columns_preserved,
    make_edge_case_rows,
    table,
)

WEIGHTS_SCHEMA = "source string, weight double"


def make_corpus(spark, sizes_by_source):
    source_size_pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (n, "w " * size, "en", source)
            for n, (source, size) in enumerate(source_size_pairs)
        ],
    )


def reference_mixing_targets(sizes, weights):
    """Compute target sizes by capping sources at 3x their size and redistributing the excess until convergence."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if size_per_weight * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: size_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


def test_source_mix_query_approximates_each_target(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, data_dir).join(docs, "doc_id").collect():
        assert row.size == len(row.text.encode().split()) and row.taken in (
            0,
            row.size,
            2 * row.size,
            3 * row.size,
        )
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = reference_mixing_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    for source, rows in rows_by_source.items():
        [(source_size, target)] = {(row.source_size, row.target) for row in rows}
        assert (source_size, target) == (
            sizes[source],
            pytest.approx(targets[source], rel=1e-12),
        )
        assert sum(row.taken for row in rows) == pytest.approx(target, rel=0.05)


def test_redistributes_excess_budget_of_capped_sources(spark):
    docs = make_corpus(
        spark, {"a": [10], "B": [10] * 10, "é": [10] * 49, None: [10] * 40, "c": [0]}
    )
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    assert dict(weights.collect()) == {"B": 5, "a": 2, "c": 1, "é": 5, None: 2}
    rows = plan_mix(docs, weights).allocation().collect()
    targets = {"B": 300, "a": 30, "c": 0, "é": 670 * 5 / 7, None: 670 * 2 / 7}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    copy_counts = Counter((row.source, row.copies) for row in rows)
    assert copy_counts == {
        ("B", 3): 10,
        ("a", 3): 1,
        ("c", 0): 1,
        ("é", 1): 48,
        ("é", 0): 1,
        (None, 1): 19,
        (None, 0): 21,
    }


def test_samples_lowest_pareto_ranks_in_proportion_to_importance(spark):
    docs = make_corpus(spark, {"web": [4] * 4000}).withColumn(
        "worth", 1 + 2 * (col("doc_id") % 2)
    )
    mix = plan_mix(
        docs,
        table(spark, WEIGHTS_SCHEMA, [("web", 1)]),
        budget_share=1.4,
        importance="worth",
    )
    inclusion_probs = {1: 0.2, 3: 0.6}

    def compute_pareto_rank(unit):
        prob = inclusion_probs[unit.importance]
        return unit.draw / (1 - unit.draw) / (prob / (1 - prob))

    sampled_ids = {
        row.doc_id
        for row in sorted(
            mix.units.collect(), key=lambda row: compute_pareto_rank(row.unit)
        )[:1600]
    }
    assert Counter(row.doc_id for row in mix.documents().collect()) == {
        n: 1 + (n in sampled_ids) for n in range(4000)
    }
    assert sum(n % 2 for n in sampled_ids) == pytest.approx(0.6 * 2000, abs=50)


@pytest.mark.parametrize("drawn", [3, 2997])
def test_sample_size_is_exact_at_extreme_sampling_fractions(spark, drawn):
    docs = make_corpus(spark, {"web": [4] * 3000}).withColumn(
        "worth", 1 + col("doc_id") % 2
    )
    mix = plan_mix(
        docs,
        table(spark, WEIGHTS_SCHEMA, [("web", 1)]),
        budget_share=drawn / 3000,
        importance="worth",
    )
    counts_by_importance = Counter(row.worth for row in mix.documents().collect())
    assert counts_by_importance.total() == drawn and (
        drawn == 3 or counts_by_importance[2] == 1500
    )


def test_distinct_texts_with_same_id_are_sampled_separately(spark):
    docs = table(
        spark, DOCUMENTS_SCHEMA, [(7, f"word{n}", "en", "web") for n in range(100)]
    )
    assert (
        plan_mix(docs, table(spark, WEIGHTS_SCHEMA, [("web", 1)]), budget_share=0.3)
        .documents()
        .count()
        == 30
    )


def test_allocation_is_deterministic_and_depends_on_seed(spark, configure):
    rng = random.Random(8)
    docs = make_corpus(
        spark,
        {
            source: [int(rng.lognormvariate(3, 1)) for _ in range(400)]
            for source in "abc"
        },
    )
    weights = table(
        spark, WEIGHTS_SCHEMA, [("a", 3), ("b", 1), ("c", 0), ("absent", 9)]
    )
    baseline = sorted(plan_mix(docs, weights).allocation().collect())
    assert {row.copies for row in baseline if row.source == "c"} == {0}
    assert sum(row.size * row.copies for row in baseline) == pytest.approx(
        sum(row.size for row in baseline), rel=0.01
    )
    assert sorted(plan_mix(docs, weights, seed=1).allocation().collect()) != baseline
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        sorted(plan_mix(docs.repartition(5), weights).allocation().collect())
        == baseline
    )


def test_edge_case_rows_are_replicated_as_allocated_without_python_udfs_or_shuffle(
    odd_docs,
):
    mix = plan_mix(odd_docs, assign_cyclic_weights(odd_docs, (5, 2, 1)))
    allocation = mix.allocation().collect()
    rows = mix.documents().collect()
    assert len(allocation) == len(make_edge_case_rows()) and {
        row.copies for row in allocation if not row.size
    } == {0}
    assert {row.copies for row in allocation if row.size and row.source != "web"} == {3}
    expected_counts = Counter(
        (row.doc_id, row.source) for row in allocation for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.source) for row in rows) == expected_counts
    assert (
        mix.documents().columns == odd_docs.columns
        and are_conflicting_columns_preserved(rows)
    )
    plan = mix.documents()._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "hashpartitioning")
    )


def test_empty_input_returns_empty_mix(no_docs):
    mix = plan_mix(no_docs, assign_cyclic_weights(no_docs, (5, 2, 1)))
    assert mix.allocation().collect() == mix.documents().collect() == []
