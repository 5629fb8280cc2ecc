"""Text normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_replace,
    substring,
    trim,
    when,
)

from skyledger.functions.columns import ColumnOrName, null_if_any

# Leading or trailing Unicode whitespace. The lookbehind avoids rescanning long runs of inner whitespace.
_TRIM_PATTERN = r"(?U)\A\s++|\s(?<!\s\s)\s*+\z"

# Placeholder strings that feeds send for missing values.
MISSING_MARKERS = ("", "None")


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace.

    ``trim`` removes only spaces, but is much faster than a regex. It is used as a fast path when
    its result starts and ends with a visible ASCII character.
    """
    trimmed = trim(text)
    is_fully_trimmed = trimmed.between("!", "~") & substring(trimmed, -1, 1).between(
        "!", "~"
    )
    return when(is_fully_trimmed, trimmed).otherwise(
        regexp_replace(text, _TRIM_PATTERN, "")
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Strip whitespace and replace missing-value markers with null, preserving case."""
    return null_if_any(strip(text), *MISSING_MARKERS)


def has_text(text: ColumnOrName) -> Column:
    """Check whether :func:`normalize_text` would return a non-null value."""
    return coalesce(~strip(text).isin(*MISSING_MARKERS), lit(False))


def normalize_search_term(text: ColumnOrName) -> Column:
    """Strip and lowercase a search term; null if the result is empty."""
    return null_if_any(lower(strip(text)), "")


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
