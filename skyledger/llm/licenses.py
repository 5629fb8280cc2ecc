"""Detect licence names and notices using diagonal voting.

When the n-gram at word i of a document matches the n-gram at word j of a template, it votes for diagonal
i - j, the template's implied start position. An exact copy puts all its votes on one diagonal, and each
inserted or deleted word shifts the subsequent votes to an adjacent diagonal.
"""

import math
from bisect import bisect
from collections.abc import Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    lag,
    posexplode,
    struct,
)

from skyledger.functions.columns import evaluate_once
from skyledger.llm.batches import make_text_udf
from skyledger.llm.frames import with_lookup_column, document_key
from skyledger.llm.license_templates import TEMPLATES, Template
from skyledger.llm.words import hash_values, find_token_spans, tokenize, rolling_hashes
from skyledger.sources.scratch import SavedCopy

MIN_SIMILARITY = 0.8
MAX_DRIFT = 8

# Templates shorter than this are treated as licence names and must match exactly.
NOTICE_WORDS = 12

_NOTICE_GRAM, _NAME_GRAM = 4, 2
_MAX_BROADCAST_GRAMS = 1_000_000

_FINDINGS_SCHEMA = """struct<n_words: long, matches: array<struct<
    first_word: long, end_word: long, start: long, end: long, template: int, label: string, similarity: double
>>>"""

# A match as (start word index, exclusive end word index, similarity).
_Span = tuple[int, int, float]


class _Rule(NamedTuple):
    """A tokenized template and its matching thresholds."""

    label: str
    words: list[bytes]
    gram_words: int
    min_similarity: float
    max_drift: int

    @property
    def min_votes(self) -> int:
        """The minimum number of matching n-grams, assuming each allowed word edit invalidates n of them."""
        max_edits = math.floor(round((1 - self.min_similarity) * len(self.words), 6))
        return max(
            len(self.words) - self.gram_words + 1 - max_edits * self.gram_words, 1
        )

    @property
    def reach(self) -> int:
        """The maximum distance between the diagonals of one match, i.e. the maximum number of inserted words."""
        return math.ceil(2 * len(self.words) * (1 / self.min_similarity - 1))

    def may_match(self, words: list[bytes]) -> bool:
        """Check whether ``words`` contains enough template words, in any order, to reach ``min_similarity``."""
        overlap = sum(map(set(words).__contains__, self.words))
        return 2 * overlap / (len(self.words) + overlap) >= self.min_similarity


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Add a ``licenses`` struct column with each document's ``n_words`` and its ``matches`` in order of appearance.

    Each match has word indices ``first_word`` and ``end_word``, code point offsets ``start`` and ``end`` (ends
    are exclusive), the ``template`` index into ``templates``, that template's ``label``, and a ``similarity``
    score: twice the number of aligned words divided by the combined word count of the span and template.

    Names must match an exact word sequence. For notices, diagonals are merged into a band if their gap is at
    most ``max_drift`` or the longest insertion ``min_similarity`` allows, whichever is larger. Every span near
    them that reaches ``min_similarity`` is a match. Matches of the same notice never overlap; matches of
    different templates may, and all are returned.

    Null or empty texts have no words, long texts are scanned in full, and duplicate rows get identical results.
    Other columns pass through, and empty input produces empty output.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    rules = [
        _compile_template(template, min_similarity, max_drift) for template in templates
    ]
    if not rules:
        raise ValueError("there are no templates to look for")
    bands = _merge_diagonals(_count_diagonal_votes(docs, rules))
    band = struct("template", "low", "high", "diagonals")
    candidates = bands.groupBy("key").agg(collect_list(band).alias("bands"))
    verify_udf = make_text_udf(partial(_verify_candidates, rules), _FINDINGS_SCHEMA)
    docs_with_bands = with_lookup_column(
        docs, document_key(), SavedCopy(candidates).rows, "licenses"
    )
    return docs_with_bands.withColumn(
        "licenses", evaluate_once(verify_udf("text", "licenses"))
    )


def _compile_template(
    template: Template, min_similarity: float, max_drift: int
) -> _Rule:
    words = tokenize(template.text)
    if not words:
        raise ValueError(f"the template for {template.label!r} has no words")
    if len(words) < NOTICE_WORDS:
        return _Rule(template.label, words, min(_NAME_GRAM, len(words)), 1.0, 0)
    rule = _Rule(template.label, words, _NOTICE_GRAM, min_similarity, max_drift)
    # Votes before and after a long insertion must share a band, since neither side may reach min_votes alone.
    return rule._replace(max_drift=max(max_drift, rule.reach))


def _hash_ngrams(lengths: Sequence[int], words: list[bytes]) -> list[np.ndarray]:
    word_hashes = hash_values(words)
    return [rolling_hashes(word_hashes, length).view(np.int64) for length in lengths]


def _build_template_ngrams(spark: SparkSession, rules: list[_Rule]) -> DataFrame:
    rows = [
        {
            "gram": ngram,
            "template": idx,
            "offset": offset,
            "max_drift": rule.max_drift,
            "min_votes": rule.min_votes,
        }
        for idx, rule in enumerate(rules)
        for offset, ngram in enumerate(
            _hash_ngrams([rule.gram_words], rule.words)[0].tolist()
        )
    ]
    ngrams = spark.createDataFrame(pa.Table.from_pylist(rows))
    return broadcast(ngrams) if len(rows) <= _MAX_BROADCAST_GRAMS else ngrams


def _count_diagonal_votes(docs: DataFrame, rules: list[_Rule]) -> DataFrame:
    """Count matching n-grams as ``votes`` per document, template and ``diagonal``."""
    hash_words = partial(_hash_ngrams, sorted({rule.gram_words for rule in rules}))
    hash_udf = make_text_udf(
        lambda text: hash_words(tokenize(text)), "array<array<long>>"
    )
    return (
        docs.select(document_key().alias("key"), hash_udf("text").alias("by_length"))
        .select("key", explode_outer("by_length").alias("grams"))
        .select("key", posexplode("grams").alias("word_no", "gram"))
        .join(_build_template_ngrams(docs.sparkSession, rules), "gram")
        .groupBy(
            "key",
            "template",
            "max_drift",
            "min_votes",
            (col("word_no") - col("offset")).alias("diagonal"),
        )
        .agg(count("*").alias("votes"))
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge nearby ``diagonals`` into bands from ``low`` to ``high``, keeping those with at least ``min_votes``."""
    diagonals = collect_list(struct("diagonal", "votes")).alias("diagonals")
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    starts_band = col("diagonal") - lag("diagonal").over(window) > col("max_drift")
    return (
        votes.repartition("key")
        .withColumn("starts_band", starts_band)
        .withColumn("band", count_if("starts_band").over(window))
        .groupBy("key", "template", "min_votes", "band")
        .agg(
            F.min("diagonal").alias("low"),
            F.max("diagonal").alias("high"),
            diagonals,
            F.sum("votes").alias("votes"),
        )
        .filter("votes >= min_votes")
    )


def _verify_candidates(
    rules: list[_Rule], text: str, bands: list[dict] | None
) -> tuple[int, list[tuple]]:
    """Verify each template's candidate bands against ``text`` and return the word count and sorted matches."""
    words, matches = tokenize(text), []
    offsets = find_token_spans(text) if bands else None
    for rule_idx, rule_bands in groupby(
        sorted(bands or (), key=itemgetter("template")), itemgetter("template")
    ):
        rule = rules[rule_idx]
        find_spans = (
            _find_name_spans if len(rule.words) < NOTICE_WORDS else _find_notice_spans
        )
        for start, end, similarity in find_spans(rule, words, list(rule_bands)):
            matches.append(
                (
                    start,
                    end,
                    offsets[start, 0],
                    offsets[end - 1, 1],
                    rule_idx,
                    rule.label,
                    similarity,
                )
            )
    return len(words), sorted(matches)


def _find_name_spans(rule: _Rule, words: list[bytes], bands: list[dict]) -> list[_Span]:
    """Find exact matches of a licence name. Each of its bands is a single diagonal."""
    ranges = ((band["low"], band["low"] + len(rule.words)) for band in bands)
    return [
        (start, end, 1.0)
        for start, end in ranges
        if words[max(start, 0) : end] == rule.words
    ]


def _find_notice_spans(
    rule: _Rule, words: list[bytes], bands: list[dict]
) -> list[_Span]:
    """Find non-overlapping matches of a notice, searching around diagonals in descending order of votes.

    Spurious votes can extend a band across several notices or an entire book. Each alignment is therefore
    limited to words within ``rule.reach`` of its diagonal, so its cost depends only on the template.
    """
    candidates = (
        (-entry["votes"], entry["diagonal"])
        for band in bands
        for entry in band["diagonals"]
    )
    spans, visited = [], set()
    for _, diagonal in sorted(candidates):
        midpoint = diagonal + len(rule.words) // 2
        insert_idx = bisect(spans, midpoint, key=itemgetter(0))
        gap_start = spans[insert_idx - 1][1] if insert_idx else 0
        gap_end = spans[insert_idx][0] if insert_idx < len(spans) else len(words)
        window_start = max(diagonal - rule.reach, gap_start)
        window_end = min(diagonal + len(rule.words) + rule.reach, gap_end)
        is_covered = insert_idx > 0 and midpoint < gap_start
        if (
            is_covered
            or (window_start, window_end) in visited
            or not rule.may_match(words[window_start:window_end])
        ):
            continue
        visited.add((window_start, window_end))
        start, end, similarity = _find_best_span(
            rule.words, words[window_start:window_end]
        )
        if similarity >= rule.min_similarity:
            spans.insert(
                insert_idx, (window_start + start, window_start + end, similarity)
            )
    return spans


def _find_best_span(template: list[bytes], words: list[bytes]) -> _Span:
    """Find the span of ``words`` most similar to ``template``, excluding spurious word matches at either end.

    Alignment uses the longest common subsequence (LCS), so fragments of an adjacent copy cannot distort it.
    The LCS uses one bit per template word (Hyyrö, "Bit-Parallel LCS-length Computation Revisited", 2004).
    """
    masks, full_mask = {}, (1 << len(template)) - 1
    for position, word in enumerate(template):
        masks[word] = masks.get(word, 0) | 1 << position
    word_matches = [
        (position, masks[word]) for position, word in enumerate(words) if word in masks
    ]
    best_span = 0, 0, 0.0
    for match_idx, (first, _) in enumerate(word_matches):
        unaligned = full_mask
        for last, mask in word_matches[match_idx:]:
            hits = unaligned & mask
            unaligned = ((unaligned + hits) | (unaligned - hits)) & full_mask
            lcs_length = len(template) - unaligned.bit_count()
            similarity = 2 * lcs_length / (len(template) + last + 1 - first)
            if similarity > best_span[2]:
                best_span = first, last + 1, similarity
        # A later start cannot produce a longer LCS, so this is an upper bound on the remaining similarities.
        if 2 * lcs_length / (len(template) + lcs_length) <= best_span[2]:
            break
    return best_span
