"""Tests for benchmark decontamination. All questions and answers are synthetic."""

import random

import pytest

from skyledger.llm import queries
from skyledger.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    are_conflicting_columns_preserved,
    make_edge_case_rows,
    make_random_text,
    table,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def collect_contamination(spark, texts, items, **options):
    result_df = find_contamination(
        documents(spark, texts), table(spark, BENCHMARK_SCHEMA, items), **options
    )
    return [row.contamination for row in sorted(result_df.collect())]


def test_benchmark_overlap_matches_sql(spark, data_dir):
    result_df = queries.benchmark_overlap(spark, data_dir)
    assert result_df.filter("contaminated").count() > 0
    assert_matches_sql(result_df, "benchmark_overlap", data_dir)


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 Quiz:  WHAT is—the\n capital, of (Ürland)?! Nobody knows."
    [result] = collect_contamination(
        spark, [text], [(10, "what is—the capital of Ürland"), (9, "Capital of")]
    )
    [span] = result.spans
    assert text[span.start : span.end] == "WHAT is—the\n capital, of (Ürland"
    assert (
        result.n_words,
        result.n_hit,
        span.first_word,
        span.end_word,
        result.item_ids,
    ) == (9, 5, 2, 7, ["10", "9"])


def test_window_match_requires_thirteen_whole_words(spark):
    words = make_random_text(1, 30).split()
    texts = [
        " ".join(words[3:16]),
        " ".join(words[3:15]),
        "x" + " ".join(words[3:16]),
        " ".join(words[3:16]) + "x",
    ]
    assert [
        result.n_hit
        for result in collect_contamination(spark, texts, [(1, " ".join(words))])
    ] == [13, 0, 0, 0]


def test_contamination_threshold_is_five_percent_of_words(spark):
    texts = [
        f"needle {make_random_text(1, 19)}",
        f"needle {make_random_text(1, 20)}",
        "",
        None,
    ]
    assert [
        result.contaminated
        for result in collect_contamination(spark, texts, [(1, "Needle")])
    ] == [True, False, False, False]


@pytest.mark.parametrize("automaton_words", [10_000, 250])
def test_overlapping_windows_match_brute_force_with_one_or_more_automata(
    spark, automaton_words
):
    rng = random.Random(6)
    items = [(n, " ".join(rng.choices("abcd", k=rng.randint(2, 6)))) for n in range(12)]
    items += [(99, make_random_text(7, 600))]
    texts = [" ".join(rng.choices("abcde", k=40)) for _ in range(30)] + [
        make_random_text(7, 600)[2000:3000]
    ]
    for text, result in zip(
        texts,
        collect_contamination(
            spark, texts, items, window_words=4, automaton_words=automaton_words
        ),
    ):
        words, hit_positions, matched_item_ids = text.split(), set(), set()
        for item_id, item in ((item_id, item.split()) for item_id, item in items):
            size = min(len(item), 4)
            windows = [
                item[start : start + size] for start in range(len(item) - size + 1)
            ]
            for start in (
                start
                for start in range(len(words))
                if words[start : start + size] in windows
            ):
                hit_positions.update(range(start, start + size))
                matched_item_ids.add(str(item_id))
        assert (result.n_hit, result.item_ids) == (
            len(hit_positions),
            sorted(matched_item_ids),
        )
        assert {
            pos
            for span in result.spans
            for pos in range(span.first_word, span.end_word)
        } == hit_positions


def test_searches_both_question_and_answer_fields(spark):
    benchmark_df = table(
        spark,
        "item_id string, question string, answer string",
        [("q1", "who wrote it", "old nan")],
    )
    docs_df = documents(spark, ["Who wrote it?", "Old Nan did", "it old"])
    assert [
        row.doc_id
        for row in drop_contaminated(
            docs_df, benchmark_df, fields=["question", "answer"]
        ).collect()
    ] == [2]


def test_handles_edge_case_benchmark_items(spark):
    items = [(1, None), (2, "?!"), (None, "red fox"), (3, "fox"), (3, "fox")]
    [result] = collect_contamination(spark, ["a red fox"], items)
    assert (result.n_hit, result.item_ids) == (2, ["3"])
    assert collect_contamination(spark, ["a red fox"], [])[0] == (3, 0, [], [], False)


def test_edge_case_rows_are_evaluated_independently(spark, odd_docs):
    benchmark_df = table(
        spark,
        BENCHMARK_SCHEMA,
        [(1, make_random_text(1, 20)), (2, make_random_text(6, 150_000)[-200:])],
    )
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    rows = clean_df.collect()
    assert clean_df.columns == odd_docs.columns and are_conflicting_columns_preserved(
        rows
    )
    assert sorted((row[:5] for row in rows), key=repr) == sorted(
        make_edge_case_rows()[2:], key=repr
    )
    [span] = (
        find_contamination(odd_docs, benchmark_df)
        .filter("doc_id = 6")
        .first()
        .contamination.spans
    )
    assert span.end_word == 150_000


def test_empty_input_returns_no_rows(spark, no_docs):
    assert (
        drop_contaminated(
            no_docs, table(spark, BENCHMARK_SCHEMA, [(1, "word")])
        ).collect()
        == []
    )
