"""Numeric helpers for non-finite values, rounding, means and medians."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    expr,
    get,
    greatest,
    isnan,
    least,
    lit,
    pmod,
    rint,
    shiftright,
    try_subtract,
    when,
)

from skyledger.functions.columns import ColumnOrName, as_column

# Means are computed in DECIMAL(38, 16), so values and sums must stay below this magnitude.
_EXACT_DECIMAL_LIMIT = 1e22


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through sums."""
    return when(~isnan(value), as_column(value))


def is_finite(value: ColumnOrName) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    return when(
        as_column(value).isNotNull(), least(greatest(value, lit(low)), lit(high))
    )


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to a multiple of ``step`` using integer arithmetic."""
    return try_subtract(value, pmod(value, lit(step)))


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round half to even by scaling, rounding to an integer and scaling back, all in double precision.

    This matches NumPy. ``bround`` converts through a decimal string and can differ: it rounds 1.015
    to 1.02, whereas this returns 1.01.
    """
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def finite_or_null_sql(column: str) -> str:
    """Return the SQL equivalent of :func:`finite_or_null`, for view definitions."""
    return f"IF(abs({column}) < DOUBLE('Infinity'), {column}, NULL)"


def exact_decimal_sql(column: str) -> str:
    """Return SQL that casts a double to its printed decimal value: null if not finite, an error on overflow."""
    overflow_error = (
        f"raise_error('{column} has a value too large for an exact mean: ' || {column})"
    )
    value = finite_or_null_sql(column)
    return f"CAST(IF(abs({value}) >= {_EXACT_DECIMAL_LIMIT}D, {overflow_error}, {value}) AS DECIMAL(38, 16))"


def rounded_mean_sql(column: str, decimals: int) -> str:
    """Return SQL for the mean of a column's finite values, rounded half away from zero.

    Means of rounded values often fall exactly on a tie, where floating-point summation order
    would decide the result, so the mean is always computed in decimal arithmetic.
    """
    return f"DOUBLE(round(sum({exact_decimal_sql(column)}) / nullif(count({finite_or_null_sql(column)}), 0), {decimals}))"


def rounded_mean(column: str, decimals: int) -> Column:
    """Return :func:`rounded_mean_sql` as an aggregate column expression."""
    return expr(rounded_mean_sql(column, decimals))


def median_of_sorted(values: ColumnOrName) -> Column:
    """Return the median of a sorted array, averaging the middle two values if its size is even; null if empty."""
    size = array_size(values)
    lower, upper = (
        get(values, shiftright(end, 1)).cast("double") for end in (size - 1, size)
    )
    return (lower + upper) / 2
