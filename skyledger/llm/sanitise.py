"""Information-theoretic sanitisation: redact PII and the terms that could re-identify it.

Masking an address achieves little if a rare name beside it occurs nowhere else. An entity c carries
IC(c) = -log P(c) bits, and a term t reveals PMI(c; t) = log(P(c, t) / (P(c) P(t))) of them (Sánchez and
Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization", 2016). All probabilities
are relative document frequencies over the whole corpus.

A term is a lower-cased alphanumeric token outside any entity span. It is generalised to its stem:
``mar*`` for ``marlowe``.
"""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    count,
    explode_outer,
    isnotnull,
    lit,
    log2,
    try_divide,
    when,
    xxhash64,
)

from skyledger.functions.columns import evaluate_once
from skyledger.llm.batches import decode_texts, slice_by_bytes, make_text_udf
from skyledger.llm.bloom import BloomFilter
from skyledger.llm.entities import Entity, find_entities
from skyledger.llm.frames import with_lookup_column, document_key
from skyledger.llm.words import hash_values, tokenize
from skyledger.operators.grouping import join_lookup
from skyledger.sources.scratch import SavedCopy

MAX_DISCLOSURE = 0.9
MIN_TEXTS = 1

# Span kind for a redacted revealing term.
TERM = "term"

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, replacement: string>>"
)
_WORD_PATTERN = re.compile(r"[^\W_]+")
_STEM_CHARS = 3
_MAX_BUFFERED_TERMS = 500_000


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    replacement: str


def compute_disclosures(docs: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Compute how much each ``term`` reveals about each ``entity``, as ``bits`` (PMI) and ``disclosure`` (PMI / IC).

    A term and an entity co-occur if they appear in the same document, at any distance.
    A pair must co-occur in at least ``min_texts`` distinct texts. A value of 1 is the conservative choice, since
    most people are mentioned only once; higher values avoid flagging words that are merely rare. An entity that
    appears in every document carries no information, so its disclosure is null.
    """
    with (
        SavedCopy(_distinct_texts(_filter_by_entity_presence(docs, True))) as texts,
        SavedCopy(_extract_mentions(texts)) as mentions,
        _score_term_entity_pairs(docs, texts, mentions, min_texts) as scored_pairs,
    ):
        return SavedCopy(scored_pairs).rows


def sanitise(
    docs: DataFrame,
    max_disclosure: float = MAX_DISCLOSURE,
    min_texts: int = MIN_TEXTS,
    everywhere: bool = False,
) -> DataFrame:
    """Return ``docs`` with ``text`` sanitised and a ``pii_spans`` column of the spans replaced in the original.

    Each entity is replaced by its kind, such as ``[EMAIL]``. A term with any disclosure above ``max_disclosure``
    (see :func:`compute_disclosures`) is replaced by its stem, or by ``[REMOVED]`` if it has no stem or the stem
    also exceeds the threshold. Documents without entities are unchanged unless ``everywhere`` is set.

    Spans have ``kind``, ``start``, ``end`` (code points, exclusive) and ``replacement``, and are ordered by
    start, then kind. Overlapping entities are all listed but share one replacement. Texts are never truncated,
    null and empty texts are unchanged, and each duplicate row counts as a document. Other columns pass
    through, and empty input produces empty output.
    """
    docs_with_entities = SavedCopy(_filter_by_entity_presence(docs, True)).rows
    target_docs = docs if everywhere else docs_with_entities
    with _find_revealing_terms(
        docs, docs_with_entities, max_disclosure, min_texts
    ) as revealing:
        candidates = target_docs.select(
            document_key().alias("key"),
            _candidate_terms_column(revealing).alias("terms"),
        )
        terms = candidates.select("key", explode_outer("terms").alias("term"))
        to_redact = SavedCopy(
            terms.join(revealing, "term", "semi")
            .groupBy("key")
            .agg(collect_set("term").alias("terms"))
        )

    redact_udf = make_text_udf(
        _redact_text, f"struct<text: string, spans: {_SPANS_SCHEMA}>"
    )
    redacted = _with_terms_to_redact(target_docs, to_redact.rows, "pii_spans")
    redacted = redacted.withColumn(
        "pii_spans", evaluate_once(redact_udf("text", "pii_spans"))
    )
    text = when(isnotnull("text"), col("pii_spans.text"))
    sanitised = redacted.withColumns(
        {"text": text, "pii_spans": col("pii_spans.spans")}
    )
    if everywhere:
        return sanitised
    return sanitised.union(
        _filter_by_entity_presence(docs, False).withColumn(
            "pii_spans", array().cast(_SPANS_SCHEMA)
        )
    )


def _filter_by_entity_presence(docs: DataFrame, has_entities: bool) -> DataFrame:
    return docs.filter(
        make_text_udf(
            lambda text: bool(find_entities(text)) == has_entities, "boolean"
        )("text")
    )


def _with_terms_to_redact(
    docs: DataFrame, to_redact: DataFrame, output_col: str
) -> DataFrame:
    """Add each document's terms ``to_redact`` as ``output_col``, or null. Only Bloom filter matches are shuffled."""
    candidates, unmatched = BloomFilter(to_redact, col("key.text_hash")).split(
        docs, document_key()["text_hash"]
    )
    unaffected = unmatched.withColumn(output_col, lit(None).cast("array<string>"))
    return with_lookup_column(candidates, document_key(), to_redact, output_col).union(
        unaffected
    )


def _terms_column() -> Column:
    return make_text_udf(lambda text: list(_extract_terms(text)), "array<string>")(
        "text"
    )


def _candidate_terms_column(revealing_terms: DataFrame) -> Column:
    """Prefilter each text's terms with a Bloom filter of ``revealing_terms`` to avoid shuffling the rest."""
    bloom = BloomFilter(revealing_terms, xxhash64("term"), per_cell=1)

    def find_candidate_terms(text: str) -> list[str]:
        terms = list(_extract_terms(text))
        return [
            terms[index]
            for index in np.flatnonzero(
                bloom.passes(hash_values(map(str.encode, terms)))
            )
        ]

    return make_text_udf(find_candidate_terms, "array<string>")("text")


def _distinct_texts(docs: DataFrame) -> DataFrame:
    texts = docs.groupBy("text").agg(count("*").alias("copies"))
    return texts.withColumns({"text_hash": xxhash64("text"), "terms": _terms_column()})


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per text and ``entity``, with the entity's document count and text-set digest (``company``)."""
    entities_udf = make_text_udf(
        lambda text: list({entity.value for entity in find_entities(text)}),
        "array<string>",
    )
    text_entities = texts.select(
        "text_hash", "copies", entities_udf("text").alias("entities")
    )
    mentions = text_entities.select(
        "text_hash", "copies", explode_outer("entities").alias("entity")
    )
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("copies").alias("entity_docs"), bit_xor("text_hash").alias("company")
    )
    return join_lookup(mentions, entity_stats, ["entity"])


def _find_revealing_terms(
    docs: DataFrame,
    docs_with_entities: DataFrame,
    max_disclosure: float,
    min_texts: int,
) -> SavedCopy:
    """Return every ``term`` with a disclosure above ``max_disclosure``.

    Entities that occur in exactly the same texts have the same disclosures, so only one representative is scored.
    This avoids a cross product of addresses and names in documents such as directories.
    """
    with SavedCopy(_distinct_texts(docs_with_entities)) as texts:
        entity_groups = _extract_mentions(texts).groupBy(
            "text_hash", "copies", "entity_docs", "company"
        )
        with (
            SavedCopy(entity_groups.agg(F.min("entity").alias("entity"))) as mentions,
            _score_term_entity_pairs(
                docs, texts, mentions, min_texts, max_disclosure
            ) as scored_pairs,
        ):
            return SavedCopy(scored_pairs.select("term").distinct())


@contextmanager
def _score_term_entity_pairs(
    docs: DataFrame,
    texts: DataFrame,
    mentions: DataFrame,
    min_texts: int,
    above: float | None = None,
) -> Iterator[DataFrame]:
    """Score the terms of ``texts`` against their ``mentions``, optionally keeping disclosures ``above`` a threshold.

    A pair's document count is bounded by its entity's. Terms too common to exceed the threshold even at that bound
    are pruned before pairing, and counts of terms absent from ``texts`` are pruned before the shuffle. Neither
    optimisation changes the result. The yielded DataFrame is valid only inside the ``with`` block.
    """
    information_content = log2(docs.count() / col("entity_docs"))

    def compute_pmi(count_col: str) -> Column:
        return information_content + log2(col(count_col) / col("term_docs"))

    def passes_threshold(count_col: str) -> Column:
        return (
            lit(True)
            if above is None
            else try_divide(compute_pmi(count_col), information_content) > above
        )

    text_terms = texts.select("text_hash", explode_outer("terms").alias("term"))
    partial_counts = docs.select("text").mapInArrow(
        _count_terms, "term string, docs long"
    )
    relevant_counts, _ = BloomFilter(text_terms, xxhash64("term")).split(
        partial_counts, xxhash64("term")
    )
    counts = relevant_counts.groupBy("term").agg(F.sum("docs").alias("term_docs"))
    if above is not None:
        # Solve the threshold inequality for term_docs, adding 1 to allow for rounding error.
        max_term_docs = (
            col("entity_docs") * F.pow(2.0, (1 - above) * information_content) + 1
        )
        counts = counts.filter(
            col("term_docs") <= mentions.agg(F.max(max_term_docs)).scalar()
        )
    with SavedCopy(counts) as term_counts:
        candidates, _ = BloomFilter(term_counts, xxhash64("term")).split(
            text_terms, xxhash64("term")
        )
        yield (
            join_lookup(candidates, term_counts, ["term"])
            .join(mentions, "text_hash")
            .filter(passes_threshold("entity_docs"))
            .groupBy("entity", "term", "entity_docs", "term_docs")
            .agg(F.sum("copies").alias("both_docs"), count("*").alias("texts"))
            .filter((col("texts") >= min_texts) & passes_threshold("both_docs"))
            .withColumn("bits", compute_pmi("both_docs"))
            .select(
                "entity",
                "term",
                "bits",
                try_divide("bits", information_content).alias("disclosure"),
            )
        )


def _stem(word: str) -> str | None:
    return f"{word[:_STEM_CHARS]}*" if len(word) > _STEM_CHARS else None


def _extract_terms(text: str) -> set[str]:
    # Splitting on ASCII separators is much faster than the regex, which is only needed for non-ASCII tokens.
    joined = b" ".join(
        set(tokenize(_mask_entities(text, find_entities(text))))
    ).decode()
    words = set(joined.split(" ") if joined else ())
    if not joined.isascii():
        non_ascii_words = [word for word in words if not word.isascii()]
        words.difference_update(non_ascii_words)
        words.update(map(str.lower, _WORD_PATTERN.findall(" ".join(non_ascii_words))))
    words.update(
        [f"{word[:_STEM_CHARS]}*" for word in words if len(word) > _STEM_CHARS]
    )
    return words


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per term, pre-aggregated in the task and flushed to bound memory use."""
    counts = Counter()

    def flush_counts() -> pa.RecordBatch:
        columns = {
            "term": pa.array(list(counts), pa.string()),
            "docs": pa.array(list(counts.values()), pa.int64()),
        }
        counts.clear()
        return pa.record_batch(columns)

    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            for text in decode_texts(batch["text"][row_slice]):
                counts.update(_extract_terms(text))
            if len(counts) > _MAX_BUFFERED_TERMS:
                yield flush_counts()
    yield flush_counts()


def _mask_entities(text: str, entities: list[Entity]) -> str:
    """Replace the entities in ``text`` with spaces, preserving offsets."""
    parts, cursor = [], 0
    for _, start, end, _ in entities:
        parts += [text[cursor:start], " " * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _redact_text(
    text: str, revealing_terms: list[str] | None
) -> tuple[str, list[_Span]]:
    entities = find_entities(text)
    revealing = set(revealing_terms or ())
    spans = [
        _Span(kind, start, end, f"[{kind.upper()}]") for kind, start, end, _ in entities
    ]
    for match in (
        _WORD_PATTERN.finditer(_mask_entities(text, entities)) if revealing else ()
    ):
        if (term := match[0].lower()) in revealing:
            stem = _stem(term)
            spans.append(
                _Span(
                    TERM,
                    *match.span(),
                    stem if stem and stem not in revealing else "[REMOVED]",
                )
            )
    spans.sort(key=lambda span: span.start)

    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]), spans
