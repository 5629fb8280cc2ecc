"""Detect benchmark contamination in training documents with an Aho-Corasick automaton."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import chain, repeat

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, regexp_count, xxhash64

from skyledger.functions.columns import evaluate_once
from skyledger.llm.batches import make_text_udf
from skyledger.llm.frames import unique_column_name
from skyledger.llm.words import WORD_PATTERN, find_token_spans, tokenize
from skyledger.sources.scratch import SavedCopy

WINDOW_WORDS = 13
MIN_PERCENT = 5

# An automaton uses about 2 kB of memory per benchmark word in every Python worker.
MAX_AUTOMATON_WORDS = 200_000

_FINDINGS_SCHEMA = """struct<
    n_words: long, n_hit: long, item_ids: array<string>,
    spans: array<struct<first_word: long, end_word: long, start: long, end: long>>
>"""

_UNKNOWN_WORD = "\0"

# The benchmark vocabulary (word to code) and the automaton over its encoded n-grams.
_Matcher = tuple[dict[bytes, str], ahocorasick.Automaton]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    min_percent: float = MIN_PERCENT,
    automaton_words: int = MAX_AUTOMATON_WORDS,
    name: str = "contamination",
) -> DataFrame:
    """Add a struct column ``name`` describing each document's n-gram overlap with ``benchmark``.

    Benchmark items have an ``item_id`` and the text columns in ``fields``, such as a question and an answer.
    Texts are tokenized into words, ignoring ASCII case, punctuation and whitespace, and matched on n-grams of
    ``window_words`` words. A shorter benchmark text counts as a single n-gram. The struct contains:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching n-gram;
    - ``item_ids``: the sorted ids, as strings, of the items containing those n-grams;
    - ``spans``: the matched ranges, as word indices and code point offsets in the original text, end-exclusive;
    - ``contaminated``: whether any words match and they make up at least ``min_percent`` of the document.

    Items without words match nothing, duplicate items count once, and items with a null id are matched but
    omitted from ``item_ids``. Each document is scanned once, independently and without a shuffle. A benchmark
    larger than ``automaton_words`` is broadcast in shards of about that size, with one scan per shard.

    Null or empty texts have no words and are not contaminated, long texts are scanned in full, and duplicate
    rows get identical findings. Other columns pass through, and empty input produces empty output.
    """
    items = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    items = items.filter(col("text").rlike(WORD_PATTERN))
    (n_words,) = items.agg(F.sum(regexp_count("text", lit(WORD_PATTERN)))).first()
    n_shards = math.ceil((n_words or 1) / automaton_words)

    scanned = docs.withColumn(name, lit(None).cast(_FINDINGS_SCHEMA))
    checkpoint = None
    for shard in range(n_shards):
        if shard:
            checkpoint = SavedCopy(scanned, replaces=checkpoint)
            scanned = checkpoint.rows
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        scanned = _scan_documents(
            scanned,
            name,
            _build_matcher(shard_items.distinct().collect(), window_words),
        )

    findings = col(name)
    is_contaminated = (findings["n_hit"] > 0) & (
        100 * findings["n_hit"] >= min_percent * findings["n_words"]
    )
    return scanned.withColumn(name, findings.withField("contaminated", is_contaminated))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Filter out documents flagged by :func:`find_contamination`, leaving the remaining rows unchanged."""
    name = unique_column_name(docs, "contamination")
    return (
        find_contamination(docs, benchmark, name=name, **options)
        .filter(~col(name)["contaminated"])
        .drop(name)
    )


def _build_matcher(
    items: Iterable[tuple[str | None, str]], window_words: int
) -> _Matcher:
    """Build the vocabulary and n-gram automaton for the benchmark ``items``.

    Each word is encoded as the UTF-8 bytes of its frequency rank to keep the automaton small. UTF-8 is
    self-synchronizing, so matches always start and end on word boundaries.
    """
    tokenized = [(item_id, tokenize(text)) for item_id, text in items]
    ranked = enumerate(
        Counter(chain.from_iterable(words for _, words in tokenized)).most_common(), 1
    )
    vocab = {
        word: chr(rank).encode(errors="surrogatepass").decode("latin-1")
        for rank, (word, _) in ranked
    }
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in tokenized:
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1):
            item_ids_by_ngram[
                "".join(map(vocab.get, words[start : start + length])), length
            ].add(item_id)

    automaton = ahocorasick.Automaton()
    for (ngram, length), item_ids in item_ids_by_ngram.items():
        automaton.add_word(ngram, (length, tuple(item_ids - {None})))
    automaton.make_automaton()
    return vocab, automaton


def _scan_documents(docs: DataFrame, name: str, matcher: _Matcher) -> DataFrame:
    matcher_bc = docs.sparkSession.sparkContext.broadcast(matcher)
    scan_udf = make_text_udf(
        lambda text, previous: _scan_text(matcher_bc.value, text, previous),
        _FINDINGS_SCHEMA,
    )
    return docs.withColumn(name, evaluate_once(scan_udf("text", name)))


def _scan_text(matcher: _Matcher, text: str, previous: dict | None) -> tuple:
    """Scan ``text`` with one automaton and merge its matches with the ``previous`` findings."""
    vocab, automaton = matcher
    encoded = list(map(vocab.get, tokenize(text), repeat(_UNKNOWN_WORD)))
    matches = list(automaton.iter("".join(encoded))) if vocab else []
    hit_ranges = (
        [(span["first_word"], span["end_word"]) for span in previous["spans"]]
        if previous
        else []
    )
    if not matches and not hit_ranges:
        return len(encoded), 0, [], []

    item_ids = set(previous["item_ids"] if previous else ())
    end_words = np.searchsorted(
        np.cumsum(list(map(len, encoded))),
        [last + 1 for last, _ in matches],
        side="right",
    )
    for end_word, (_, (length, matched_ids)) in zip(end_words.tolist(), matches):
        hit_ranges.append((end_word - length, end_word))
        item_ids.update(matched_ids)
    token_spans = find_token_spans(text)
    spans = [
        (start, end, token_spans[start, 0], token_spans[end - 1, 1])
        for start, end in _merge_ranges(hit_ranges)
    ]
    return (
        len(encoded),
        sum(end - start for start, end, _, _ in spans),
        sorted(item_ids),
        spans,
    )


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
