"""Strict JSON parsing and conversion of mixed-type JSON values.

Values are stored as ``VARIANT``, which, unlike a string, distinguishes ``true`` from ``"true"``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_extract_all,
    schema_of_variant,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, IntegralType

from skyledger.functions.columns import ColumnOrName, first_matching_label, null_if_any

_UNLIMITED_LENGTH_OPTIONS = dict.fromkeys(["maxNumLen", "maxStringLen"], str(2**31 - 1))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_LENGTH_OPTIONS,
}

# Tokenizes JSON into strings, empty objects, the braces and colons of other objects, and everything else.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|\{\s*+\}|[{}:]|[^"{}:]++'

# Decimal notation only: a plain cast would also accept "12f", "0x1p3" and "Infinity".
_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_INTEGER_PATTERN = r"\A[+-]?+\d++\z"

# JSON representations of falsy values.
_FALSY = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def _seal(text: ColumnOrName) -> Column:
    """Return a hash-based sentinel that is very unlikely to occur in ``text``.

    Spark's parser stops after the first JSON value and ignores trailing content. An appended
    sentinel is parsed in the expected position only if the text was exactly one value.
    """
    return xxhash64(text).cast("string")


def is_json(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one valid JSON value. Never returns null."""
    wrapped = concat(lit("["), text, lit(","), _seal(text), lit("]"))
    trailing_items = F.slice(
        from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return trailing_items.eqNullSafe(array(_seal(text)))


def parse_object(text: ColumnOrName, **field_types: str) -> Column:
    """Parse the given fields into a struct; null unless ``text`` is exactly one JSON object matching their SQL types."""
    fields_ddl = ", ".join(
        f"{name}: {sql_type}" for name, sql_type in field_types.items()
    )
    sentinel = concat(lit('{"_seal":'), _seal(text), lit("}"))
    parsed = from_json(
        concat(
            lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
        ),
        f"items array<struct<{fields_ddl}, _seal: string>>, malformed string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "malformed"},
    )

    def extract_payload(result: Column) -> Column:
        before, payload, after = (get(result["items"], index) for index in range(3))
        sentinels_match = (before["_seal"] == _seal(text)) & (
            after["_seal"] == before["_seal"]
        )
        return when(
            result["malformed"].isNull() & sentinels_match, payload.dropFields("_seal")
        )

    return get(transform(array(parsed), extract_payload), 0)


def objects_to_member_arrays(text: Column) -> Column:
    """Rewrite each non-empty object in valid JSON as ``{"members": [name, value, ...]}``.

    This lets a variant represent objects with duplicate keys, which it cannot store directly.
    """

    def rewrite_token(token: Column) -> Column:
        return (
            when(token == "{", '{"members":[')
            .when(token == ":", ",")
            .when(token == "}", "]}")
            .otherwise(token)
        )

    return array_join(
        transform(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), rewrite_token), ""
    )


def parse_array(text: Column) -> Column:
    """Parse a JSON array into an array of variants."""
    return from_json(text, "array<variant>", _STRICT_JSON_OPTIONS)


def is_present(value: Column) -> Column:
    """Check that ``value`` is neither SQL null nor JSON ``null``."""
    return value.isNotNull() & ~is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return the JSON type name: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    variant_type = schema_of_variant(value)
    return first_matching_label(
        {
            "null": variant_type == "VOID",
            "boolean": variant_type == "BOOLEAN",
            "string": variant_type == "STRING",
            "array": variant_type.startswith("ARRAY"),
            "object": variant_type.startswith("OBJECT"),
        },
        otherwise="number",
    )


def to_text(value: Column) -> Column:
    """Cast any value to a string, preserving whitespace, case and leading zeros."""
    return value.try_cast("string")


def _cast_numeric(value: Column, kind: DataType | str, parsed_text: Column) -> Column:
    """Cast a JSON number directly (the common case), or use ``parsed_text`` for a JSON string."""
    variant_type = schema_of_variant(value)
    return when(~variant_type.isin("STRING", "BOOLEAN"), value.try_cast(kind)).when(
        variant_type == "STRING", parsed_text
    )


def to_number(value: Column) -> Column:
    """Convert a number or numeric string to a finite double; null for anything else."""
    text = to_text(value)
    number = _cast_numeric(
        value, "double", when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    )
    return null_if_any(number, float("inf"), float("-inf"))


def to_integer(value: Column, kind: DataType | str = "long") -> Column:
    """Truncate a number or numeric string to an integer; null for anything else or on overflow."""
    text = to_text(value)
    parsed_text = when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind)).when(
        text.rlike(_NUMBER_PATTERN), text.try_cast("double").try_cast(kind)
    )
    return _cast_numeric(value, kind, parsed_text)


def to_flag(value: Column) -> Column:
    """Convert a JSON boolean or number (nonzero is true) to a boolean; null for anything else."""
    return when(schema_of_variant(value) != "STRING", value.try_cast("boolean"))


def is_truthy(value: Column) -> Column:
    """Return false for missing, null, false, zero and empty values, and true otherwise."""
    return coalesce(~to_json(value).isin(*_FALSY), lit(False))


def to_integers(value: Column) -> Column:
    """Convert a JSON array of 32-bit integers to ``array<int>``; null for any other value or element."""
    int_array = when(to_json(value).rlike(r"\A\[[-\d,]*+\]\z"), value).try_cast(
        "array<int>"
    )
    return when(
        array_size(array_compact(int_array)) == array_size(int_array), int_array
    )


def convert(value: Column, kind: DataType) -> Column:
    """Convert ``value`` to the data type ``kind`` using the matching converter."""
    match kind:
        case DoubleType():
            return to_number(value)
        case IntegralType():
            return to_integer(value, kind)
        case BooleanType():
            return to_flag(value)
        case ArrayType():
            return to_integers(value)
    return to_text(value)
