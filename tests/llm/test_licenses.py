"""Tests for detecting license names and notices. The modified notices are synthetic."""

import random

import pytest

from skyledger.llm import queries
from skyledger.llm.license_templates import NOTICES, Template
from skyledger.llm.licenses import scan_licenses
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    are_conflicting_columns_preserved,
    make_edge_case_rows,
    make_random_text,
)


def matches(spark, texts, *options):
    return [
        row.licenses.matches
        for row in sorted(scan_licenses(documents(spark, texts), *options).collect())
    ]


def test_detected_license_names_match_sql(spark, data_dir):
    result_df = queries.license_findings(spark, data_dir)
    assert_matches_sql(result_df, "license_mentions", data_dir)
    assert set(result_df.select("base_labels", "labels", "score").collect()) == {
        ("", "", 0.0),
        ("", "cc-by-nc", 1.0),
        ("apache", "apache,apache-2.0", 1.0),
        ("gpl", "gpl,gpl-3.0", 1.0),
        ("mit", "mit", 1.0),
    }


def test_matches_every_name_occurrence_and_ignores_near_misses(spark):
    texts = [
        "é MIT\nlicense; mit_LICENSE",
        "submit license, mit licenses, general public, a public license",
        "mit",
    ]
    mit_matches, *near_miss_matches = matches(spark, texts)
    assert [
        (match.first_word, texts[0][match.start : match.end]) for match in mit_matches
    ] == [
        (1, "MIT\nlicense"),
        (3, "mit_LICENSE"),
    ]
    assert near_miss_matches == [[], []]


def test_name_matches_can_overlap(spark):
    [doc_matches] = matches(
        spark, ["free free free free"], [Template("own", "free free free")]
    )
    assert [match[:2] for match in doc_matches] == [(0, 3), (1, 4)]


def test_matches_each_full_notice_within_surrounding_text(spark):
    texts = [
        f"{make_random_text(1, 40)} # {notice.text} */ {make_random_text(2, 40)}"
        for notice in NOTICES
    ]
    for notice, text, doc_matches in zip(NOTICES, texts, matches(spark, texts)):
        longest = max(doc_matches, key=lambda match: match.end - match.start)
        assert (
            longest.label,
            text[longest.start : longest.end],
            longest.similarity,
        ) == (*notice, 1.0)


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    words = make_random_text(3, 40).split()
    edited = [
        *words[:10],
        "new",
        *words[10:20],
        "and",
        "more",
        *words[20:30],
        *words[31:],
    ]
    reordered = [
        word
        for start in range(0, 40, 8)
        for word in words[start + 4 : start + 8] + words[start : start + 4]
    ]
    texts = [
        " ".join(tokens)
        for tokens in (
            ["intro", *edited, "outro"],
            reordered,
            words[:20],
            words + words,
        )
    ]
    edited_matches, reordered_matches, truncated_matches, repeated_matches = matches(
        spark, texts, [Template("own", " ".join(words))]
    )
    assert [match[:2] + (match.similarity,) for match in edited_matches] == [
        (1, 43, 2 * 39 / (40 + 42))
    ]
    assert reordered_matches == truncated_matches == []
    assert [match[:2] for match in repeated_matches] == [(0, 40), (40, 80)]


def test_matches_notice_with_insertion_within_similarity_threshold(spark):
    words = NOTICES[0].text.replace("/", " ").split()
    lengths = (9, 20, 33)
    texts = [
        " ".join([*words[:33], make_random_text(7, length), *words[33:]])
        for length in (*lengths, 34)
    ]
    *matches_per_doc, below_threshold_matches = matches(spark, texts, NOTICES[:1])
    for length, doc_matches in zip(lengths, matches_per_doc, strict=True):
        assert [match[:2] + (match.similarity,) for match in doc_matches] == [
            (0, 67 + length, 134 / (134 + length))
        ]
    assert below_threshold_matches == []


def test_votes_are_summed_across_long_insertion(spark):
    words = make_random_text(8, 40).split()
    # Only the first and last seven words stay contiguous. Each run gets four votes, but five are required.
    insertion_counts = {
        7: 1,
        10: 1,
        13: 1,
        16: 1,
        19: 10,
        22: 1,
        25: 1,
        28: 1,
        31: 1,
        33: 1,
    }
    text = " ".join(
        "new " * insertion_counts.get(pos, 0) + word for pos, word in enumerate(words)
    )
    [doc_matches] = matches(spark, [text], [Template("own", " ".join(words))])
    assert [match[:2] + (match.similarity,) for match in doc_matches] == [
        (0, 59, 80 / 99)
    ]


def test_matches_every_notice_in_diagonal_band(spark):
    words = make_random_text(4, 40).split()
    edited = [*words[:15], "new", *words[15:30], *words[31:]]
    # The notice's 4-grams in reverse order add votes to every eighth diagonal between those of its two copies.
    reversed_chunks = [
        word for start in range(36, -1, -4) for word in words[start : start + 4]
    ]
    texts = [
        " ".join(tokens)
        for tokens in (
            words + reversed_chunks + words,
            edited + reversed_chunks + edited,
        )
    ]
    exact_matches, edited_matches = matches(
        spark, texts, [Template("own", " ".join(words))]
    )
    assert [match[:2] + (match.similarity,) for match in exact_matches] == [
        (0, 40, 1.0),
        (80, 120, 1.0),
    ]
    assert [match[:2] + (match.similarity,) for match in edited_matches] == [
        (0, 40, 39 / 40),
        (80, 120, 39 / 40),
    ]


def test_drift_limit_above_notice_length_does_not_merge_copies(spark):
    notice = make_random_text(5, 14)
    [doc_matches] = matches(
        spark, [" ".join([notice] * 5)], [Template("own", notice)], 0.8, 20
    )
    assert [match[:2] for match in doc_matches] == [
        (start, start + 14) for start in range(0, 70, 14)
    ]


def test_matches_notice_in_very_long_diagonal_band(spark):
    words = make_random_text(6, 40).split()
    repeated_ngrams = words[20:24] * 12_000
    [doc_matches] = matches(
        spark,
        [" ".join(repeated_ngrams + words + repeated_ngrams)],
        [Template("own", " ".join(words))],
    )
    assert [match[:2] for match in doc_matches] == [(48_000, 48_040)]


def test_matches_each_randomly_edited_notice_once(spark):
    rng = random.Random(1)

    def edit_notice(notice):
        words = notice.text.split()
        for _ in range(rng.randint(0, len(words) // 7)):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["other"], ["new", words[pos]]])
        return " ".join(
            [*words, make_random_text(rng.random(), rng.choice([0, 0, 3, 30]))]
        )

    cases = [(rng.randrange(len(NOTICES)), rng.randint(1, 3)) for _ in range(600)]
    texts = [
        " ".join(edit_notice(NOTICES[template_idx]) for _ in range(copies))
        for template_idx, copies in cases
    ]
    for (template_idx, copies), doc_matches in zip(
        cases, matches(spark, texts, NOTICES), strict=True
    ):
        assert sum(match.template == template_idx for match in doc_matches) == copies


def test_rejects_empty_templates(no_docs):
    for templates in ([], [Template("blank", "...")]):
        with pytest.raises(ValueError, match="template"):
            scan_licenses(no_docs, templates)


def test_rejects_out_of_range_min_similarity(no_docs):
    for min_similarity in (0, 1.1):
        with pytest.raises(ValueError, match="min_similarity"):
            scan_licenses(no_docs, min_similarity=min_similarity)


def test_edge_case_rows_are_scanned_independently(odd_docs):
    templates = [
        Template("repeated", make_random_text(1, 3)),
        Template("twin", make_random_text(3, 20)),
        Template("unnamed", make_random_text(5, 1)),
    ]
    templates.append(
        Template("far", " ".join(make_random_text(6, 150_000).split()[-15:]))
    )
    rows = scan_licenses(
        odd_docs.withColumn("licenses", odd_docs.lang), templates
    ).collect()
    assert len(rows) == len(
        make_edge_case_rows()
    ) and are_conflicting_columns_preserved(rows)
    actual = [
        (row.doc_id, match.label, match.first_word)
        for row in rows
        for match in row.licenses.matches
    ]
    expected = [
        (1, "repeated", 0),
        (1, "repeated", 0),
        (2, "twin", 0),
        (6, "far", 149_985),
        (None, "unnamed", 0),
    ]
    assert sorted(actual, key=repr) == expected
    assert {row.licenses.n_words for row in rows if not (row.text or "").strip()} == {0}


def test_empty_input_returns_no_rows(no_docs):
    assert scan_licenses(no_docs).collect() == []
