"""Tokenization and hashing helpers that run inside Spark tasks."""

import re
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import xxhash

# A token is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Lowercases A-Z and maps every non-token byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if re.match(WORD_PATTERN, chr(byte)) else 0x20 for byte in range(256)
).lower()

# Matches the seed of Spark's built-in xxhash64.
_SEED = 42

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def tokenize(text: str) -> list[bytes]:
    """Split ``text`` into UTF-8 encoded tokens, lowercasing only A-Z."""
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def find_token_spans(text: str) -> np.ndarray:
    """Return the ``[start, end)`` code point offsets in ``text`` of each token from :func:`tokenize`."""
    return np.fromiter(
        (match.span() for match in re.finditer(WORD_PATTERN, text)),
        np.dtype((np.int64, 2)),
    )


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    return np.fromiter(map(xxhash.xxh64_intdigest, values, repeat(_SEED)), np.uint64)


def combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length unsigned arrays element-wise into order-sensitive 64-bit hashes."""
    combined = np.zeros(1, np.uint64)
    for hashes in hash_arrays:
        combined = (combined + hashes) * _ODD_MULTIPLIER
    return combined ^ (combined >> 32)


def rolling_hashes(token_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash per n-gram, or an empty array if there are fewer than ``ngram_size`` tokens."""
    num_ngrams = max(len(token_hashes) - ngram_size + 1, 0)
    return combine_hashes(
        token_hashes[offset : offset + num_ngrams] for offset in range(ngram_size)
    )
