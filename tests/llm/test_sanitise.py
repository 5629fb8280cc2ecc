"""Tests for redacting PII and the terms that disclose it. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
import time
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.entities import find_entities
from skyledger.llm.sanitise import compute_disclosures, sanitise
from tests.llm.corpus import (
    documents,
    are_conflicting_columns_preserved,
    make_edge_case_rows,
    make_random_text,
)
from tests.measuring import work_of

REFERENCE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"aZ@.-_+ ()é01",
    "a@b.c",
    "1.2.3.",
    "255",
    "256",
    "4111 1111 1111 1111",
    "+1 555 010 ",
    "0000",
]


def is_valid_pii_match(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    luhn_sum = sum(
        [digit, 2 * digit - 9 * (digit > 4)][i % 2]
        for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def reference_pii_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *m.span()) for kind, m in matches if is_valid_pii_match(kind, m[0])),
        key=lambda span: span[1],
    )


def reference_term_spans(texts):
    """Score every term-entity pair and return each text's spans of terms with over 90% disclosure of any entity."""
    tokens_by_doc = {}
    doc_freqs = Counter()
    cooccurrences = Counter()
    for doc_id, text in texts.items():
        entities = find_entities(text)
        for _, start, end, _ in entities:
            text = text[:start] + " " * (end - start) + text[end:]
        tokens_by_doc[doc_id] = [
            (match[0].lower(), *match.span()) for match in re.finditer(r"[^\W_]+", text)
        ]
        terms = {token[0] for token in tokens_by_doc[doc_id]}
        entity_values = {entity.value for entity in entities}
        doc_freqs.update(terms | entity_values)
        cooccurrences.update(product(terms, entity_values))
    disclosing_terms = {
        term
        for (term, entity), count in cooccurrences.items()
        if 1 + math.log(count / doc_freqs[term], len(texts) / doc_freqs[entity]) > 0.9
    }
    return {
        doc_id: [
            f"term:{start}:{end}"
            for term, start, end in tokens
            if term in disclosing_terms
        ]
        for doc_id, tokens in tokens_by_doc.items()
    }


@pytest.fixture(scope="module")
def letters(spark):
    """A 32-document corpus in which two documents mention the same person, whose name occurs nowhere else."""
    return documents(
        spark,
        [
            "Write to Zorvath Marlowe at zm@example.org today. Zorvath sails.",
            "The market: ZM@example.org, Zorvath Marlowe, Oakhaven, today",
            "A lone hermit uses 10.0.0.1 today",
            *(f"the market today {make_random_text(seed, 5)}" for seed in range(29)),
        ],
    )


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_entities_match_reference_patterns(text):
    assert [entity[:3] for entity in find_entities(text)] == reference_pii_spans(text)


def test_long_near_matches_are_scanned_in_linear_time():
    start_time = time.process_time()
    near_matches = [
        "@",
        "a" * 300_000,
        "1" * 300_000,
        "+1" + " " * 300_000,
        "9" * 5000 + ".1.1.1",
    ]
    assert find_entities(" ".join(near_matches)) == []
    assert time.process_time() - start_time < 5


def test_disclosure_is_fraction_of_entity_information_revealed_by_term(letters):
    rows_by_term = {
        row.term: row for row in compute_disclosures(letters, min_texts=2).collect()
    }
    assert {row.entity for row in rows_by_term.values()} == {"email:zm@example.org"}
    assert {term: row.bits for term, row in rows_by_term.items()} == pytest.approx(
        {
            "zorvath": 4,
            "zor*": 4,
            "marlowe": 4,
            "mar*": math.log2(32 / 31),
            "today": 0,
            "tod*": 0,
        }
    )
    assert rows_by_term["zorvath"].disclosure == pytest.approx(1)


def test_disclosing_terms_are_generalised_or_redacted(letters):
    rows = sorted(sanitise(letters, min_texts=2).collect())
    assert [row.text for row in rows[:3]] == [
        "Write to [REMOVED] mar* at [EMAIL] today. [REMOVED] sails.",
        "The market: [EMAIL], [REMOVED] mar*, Oakhaven, today",
        "A lone hermit uses [IP] today",
    ]
    assert [span[:3] for span in rows[1].pii_spans] == [
        ("email", 12, 26),
        ("term", 28, 35),
        ("term", 36, 43),
    ]
    assert [row[:2] for row in rows[3:]] == sorted(letters.collect())[3:]


def test_defaults_redact_on_single_cooccurrence_but_keep_common_words(letters):
    assert [row.text for row in sorted(sanitise(letters).collect())[1:3]] == [
        "The market: [EMAIL], [REMOVED] mar*, [REMOVED], today",
        "[REMOVED] [REMOVED] [REMOVED] [REMOVED] [IP] today",
    ]


def test_disclosure_is_independent_of_distance_to_entity(spark):
    body = make_random_text(1, 500)
    texts = [
        f"Zorvath {body} Quillon zm@example.org",
        f"Quillon {body} zm@example.org",
        *[body] * 30,
    ]
    docs = documents(spark, texts)
    disclosures = {
        row.term: row.disclosure for row in compute_disclosures(docs).collect()
    }
    assert [disclosures.get("zorvath"), disclosures["quillon"]] == pytest.approx([1, 1])
    assert [row.text for row in sorted(sanitise(docs).collect())[:2]] == [
        f"[REMOVED] {body} [REMOVED] [EMAIL]",
        f"[REMOVED] {body} [EMAIL]",
    ]


def test_redacts_name_that_is_part_of_or_adjacent_to_entity(spark):
    texts = [
        "Zorvath zorvath@example.org",
        "zorvath@example.org",
        "Quillon10.0.0.1",
        *["today"] * 29,
    ]
    rows = sorted(sanitise(documents(spark, texts)).collect())
    assert [row.text for row in rows[:3]] == [
        "[REMOVED] [EMAIL]",
        "[EMAIL]",
        "[REMOVED][IP]",
    ]


@pytest.mark.parametrize(
    ("max_disclosure", "min_texts"), [(0.9, 1), (0.55, 1), (0.3, 2)]
)
def test_redacted_terms_match_brute_force_scoring(spark, max_disclosure, min_texts):
    rng = random.Random(1)
    names = [f"w{n:x}" for n in range(256)]
    addresses = [f"{n}@example.org" for n in range(40)]
    samples = [
        (
            set(rng.choices(names, [1 / n**2 for n in range(4, 260)], k=60)),
            rng.sample(addresses, count),
        )
        for count in rng.choices([0, 0, 1, 3], k=60)
    ]
    samples += samples[:15]
    doc_freqs = Counter(
        value for terms, entities in samples for value in [*terms, *entities]
    )
    cooccurrences, distinct_text_counts = (
        Counter(pair for doc in docs for pair in product(*doc))
        for docs in (samples, samples[:60])
    )
    expected = {
        term
        for (term, entity), count in cooccurrences.items()
        if distinct_text_counts[term, entity] >= min_texts
        and 1 + math.log(count / doc_freqs[term], len(samples) / doc_freqs[entity])
        > max_disclosure
    }
    original_texts = [
        " ".join([*sorted(terms), *entities]) for terms, entities in samples
    ]
    rows = sorted(
        sanitise(
            documents(spark, original_texts), max_disclosure, min_texts=min_texts
        ).collect()
    )
    assert expected
    for (terms, entities), text, row in zip(samples, original_texts, rows, strict=True):
        redacted_terms = {
            text[span.start : span.end] for span in row.pii_spans if span.kind == "term"
        }
        assert redacted_terms == (terms & expected if entities else set())


def test_redacts_every_name_in_large_contact_list(spark):
    contact_list = " ".join(
        [
            *(f"name{n}" for n in range(20_000)),
            *(f"{n}@example.org" for n in range(20_000)),
        ]
    )
    row = min(sanitise(documents(spark, [contact_list, "today"])).collect())
    assert Counter(row.text.split()) == {"[REMOVED]": 20_000, "[EMAIL]": 20_000}


def test_everywhere_option_redacts_terms_in_documents_without_entities(spark, letters):
    docs = letters.union(documents(spark, ["Zorvath again"]))
    assert "Zorvath again" in [row.text for row in sanitise(docs, 0.8).collect()]
    assert "[REMOVED] again" in [
        row.text for row in sanitise(docs, 0.8, everywhere=True).collect()
    ]


def test_pii_free_texts_and_their_terms_are_not_shuffled(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    pii_free_texts = [
        rng.randbytes(800).hex(" ", 8).translate(str.maketrans("01234", "ghijk"))
        for _ in range(1000)
    ]
    pii_free_texts = [text for text in pii_free_texts if not find_entities(text)]
    documents(spark, ["Zorvath zm@example.org", *pii_free_texts]).write.parquet(
        f"{tmp_path}/docs"
    )
    with work_of(spark) as metrics:
        rows = sorted(
            sanitise(spark.read.parquet(f"{tmp_path}/docs"), everywhere=True).collect()
        )
    assert [row.text for row in rows] == ["[REMOVED] [EMAIL]", *pii_free_texts]
    assert 0 < metrics.bytes_shuffled < sum(map(len, pii_free_texts)) / 10


@pytest.mark.parametrize("max_cells", [1, 1000])
def test_null_and_duplicate_rows_are_sanitised_once_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, max_cells
):
    monkeypatch.setattr("skyledger.llm.bloom._MAX_CELLS", max_cells)
    pii_rows = [
        (doc_id, "Zorvath zm@example.org", "[REMOVED] [EMAIL]")
        for doc_id in (1, 1, None)
    ]
    pii_rows += [
        (n, f"{n:03x}name {n}@example.org today", "[REMOVED] [EMAIL] today")
        for n in range(300)
    ]
    pii_free_rows = [
        (doc_id, text, text)
        for doc_id in (1, 1, None)
        for text in (None, "", "today", "a rare word")
    ]
    docs = spark.createDataFrame(
        pii_rows + pii_free_rows, "doc_id long, text string, expected string"
    )
    rows = sanitise(docs, everywhere=True).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (doc_id, text, text) for doc_id, _, text in pii_rows + pii_free_rows
    )


def test_overlapping_entities_are_all_reported_and_entity_in_every_text_discloses_nothing(
    spark,
):
    texts = [
        f"😀 call +4222222222222@example.org {suffix}" for suffix in ("now", "soon")
    ]
    row = min(sanitise(documents(spark, texts)).collect())
    assert [span[:3] for span in row.pii_spans] == [
        ("email", 7, 33),
        ("phone", 7, 21),
        ("card", 8, 21),
    ]
    assert row.text == "😀 call [EMAIL] now"


def test_personal_data_query_matches_reference_spans(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    rows = queries.personal_data(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        row.n_term for row in rows
    )
    term_spans = reference_term_spans(texts)
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("term:")
            )
            == serialised_spans
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PII_PATTERNS
        )
        assert [
            span for span in row.spans.split(",") if span.startswith("term:")
        ] == term_spans[row.doc_id]


def test_personal_data_query_redacts_disclosing_name_in_document_without_entities(
    spark, tmp_path
):
    texts = ["Ask ZORVÄTH—today", *["Zorväth zm@example.org"] * 9, *["ask today"] * 90]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.personal_data(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows] == [
        "term:4:11",
        *["term:0:7,email:8:22"] * 9,
        *[""] * 90,
    ]
    assert (
        rows[0].sanitised_sha256
        == hashlib.sha256("Ask [REMOVED]—today".encode()).hexdigest()
    )


def test_edge_case_rows_without_pii_are_unchanged(odd_docs):
    for everywhere in (False, True):
        rows = sanitise(
            odd_docs.withColumn("pii_spans", odd_docs.lang), everywhere=everywhere
        ).collect()
        assert sorted((row[:5] for row in rows), key=repr) == sorted(
            make_edge_case_rows(), key=repr
        )
        assert are_conflicting_columns_preserved(rows) and all(
            row.pii_spans == [] for row in rows
        )


def test_empty_input_returns_no_rows(no_docs):
    assert sanitise(no_docs).collect() == []
