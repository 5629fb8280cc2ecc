"""General helpers for building column expressions."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, from_json, lit, nullif, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def null_if_any(value: Column, *sentinels: object) -> Column:
    """Replace any of ``sentinels`` with null. ``value`` is evaluated once, unless this is nested in a ``when``."""
    return reduce(nullif, map(lit, sentinels), value)


def numeric_array_literal(values: Sequence) -> Column:
    """Build a single literal from a 1-D or 2-D list of finite numbers. ``lit`` would send them one by one."""
    is_nested = bool(values) and isinstance(values[0], Sequence)
    return from_json(
        lit(json.dumps(values)),
        "array<array<double>>" if is_nested else "array<double>",
    )


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to avoid re-evaluation. Use in ``select`` or ``withColumn``.

    Predicate pushdown inlines a projected expression into the filter, which would parse a payload
    once per reference. Filters on a generator's output are not pushed below it.
    """
    return explode(array(value))
