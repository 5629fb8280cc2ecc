"""Tests for the quality classifier. The low-quality texts are synthetic."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from skyledger.llm import quality, queries
from tests.llm.corpus import (
    documents,
    are_conflicting_columns_preserved,
    make_edge_case_rows,
    make_random_text,
    table,
)

LABELS_SCHEMA = "doc_id long, label int"


def sample_text(seed):
    """Return prose-like text for even seeds, and text with excessive punctuation or repeated words for odd seeds."""
    words = make_random_text(seed, 30).split()
    if seed % 2 == 0:
        return " ".join(
            f"the {word}" if i % 3 else f"of {word}." for i, word in enumerate(words)
        )
    return " ".join(f"{word}!!" if seed % 4 == 1 else f"{word} " * 6 for word in words)


@pytest.fixture(scope="module")
def examples(spark):
    return documents(spark, map(sample_text, range(120))), table(
        spark, LABELS_SCHEMA, [(n, 1 - n % 2) for n in range(120)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return quality.train(*examples, examples_per_learner=40)


def test_single_ftrl_update_matches_published_formula():
    ftrl = quality.Ftrl(alpha=0.5, beta=1.0, l1=0.1, l2=0.2, epochs=1)
    weights = ftrl.fit([(np.array([0, 2]), np.array([1.0, 0.1]), 1)], 3)
    assert weights == pytest.approx([(0.5 - 0.1) / ((1.0 + 0.5) / 0.5 + 0.2), 0, 0])


def test_features_are_normalised_unigram_and_bigram_counts():
    _, values = quality.Features().of("go go!")
    assert (
        sorted(values[:-1] * math.sqrt(7)) == pytest.approx([1, 1, 1, 2])
        and values[-1] == 1
    )


def test_filter_keeps_only_high_quality_unseen_documents(spark, model):
    filtered_docs = quality.filter_by_quality(
        documents(spark, map(sample_text, range(1000, 1040))), model
    )
    assert sorted(row.doc_id for row in filtered_docs.collect()) == list(
        range(0, 40, 2)
    )


def test_model_is_unchanged_by_repartitioning_and_save_load_round_trip(
    spark, examples, model, tmp_path
):
    docs, labels = examples
    quality.train(
        docs.repartition(5), labels.coalesce(1), examples_per_learner=40
    ).save(spark, str(tmp_path / "model"))
    loaded_model = quality.QualityModel.load(spark, str(tmp_path / "model"))
    assert loaded_model.features == model.features
    assert np.array_equal(loaded_model.indices, model.indices) and np.array_equal(
        loaded_model.weights, model.weights
    )


def test_training_respects_max_examples(spark):
    docs = documents(spark, [f"word{n}" for n in range(50)])
    labels = table(spark, LABELS_SCHEMA, [(n, 1) for n in range(50)])
    num_words_plus_bias = 7 + 1
    assert (
        len(
            quality.train(docs, labels, max_examples=7, ftrl=quality.Ftrl(l1=0)).indices
        )
        == num_words_plus_bias
    )


def test_held_out_documents_are_classified_accurately(spark, data_dir):
    scores = queries.quality_scores(spark, data_dir)
    rows = scores.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == queries.read_table(spark, data_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.94
        )


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels = queries.read_table(spark, tiny_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, tiny_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert np.array_equal(
        *(
            queries.train_quality_model(spark, input_dir).weights
            for input_dir in (tiny_dir, str(tmp_path))
        )
    )


def test_training_and_scoring_handle_edge_case_rows_and_labels(spark, odd_docs):
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 0), (2, 1), (3, 1), (4, 1), (5, None), (None, 0), (6, 1), (77, 0)],
    )
    filtered_docs = quality.filter_by_quality(odd_docs, quality.train(odd_docs, labels))
    rows = filtered_docs.collect()
    assert (
        filtered_docs.columns == odd_docs.columns
        and are_conflicting_columns_preserved(rows)
    )
    assert sorted((row[:5] for row in rows), key=repr) == sorted(
        make_edge_case_rows()[2:], key=repr
    )


def test_untrained_model_scores_every_text_one_half(spark, no_docs):
    untrained_model = quality.train(no_docs, table(spark, LABELS_SCHEMA, []))
    assert (
        documents(spark, [None, "", "words"])
        .select(untrained_model.score("text"))
        .collect()
        == [(0.5,)] * 3
    )
    assert quality.filter_by_quality(no_docs, untrained_model).collect() == []
