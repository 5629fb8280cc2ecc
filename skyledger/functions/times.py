"""UTC date and time helpers that are independent of the session time zone.

``date_format``, ``date_trunc``, ``timestampdiff`` and ``timestamp_seconds`` all convert through the
session time zone, which shifts times that fall in a daylight saving gap. These helpers avoid them.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    greatest,
    instr,
    least,
    lit,
    regexp_replace,
    rpad,
    timestamp_add,
    try_add,
    when,
)

from skyledger.functions.columns import ColumnOrName, as_column
from skyledger.functions.numbers import floor_to

WINDOW_SECONDS = 300
POLL_SECONDS = 1800
HOUR_SECONDS = 3600
DAY_SECONDS = 86400
MICROS = 1_000_000

# Epoch seconds of 0001-01-01 00:00:00 and of 9999-12-31 23:59:59.
FIRST_EPOCH = -62135596800
LAST_EPOCH = 253402300799

EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
NOW_SQL = f"timestampadd(MICROSECOND, unix_micros(current_timestamp()), {EPOCH_SQL})"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal_sql(dt: datetime) -> str:
    """Format ``dt`` as a SQL ``TIMESTAMP_NTZ`` literal in UTC."""
    return f"TIMESTAMP_NTZ '{to_utc(dt).isoformat(sep=' ')}'"


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a literal column."""
    return expr(timestamp_literal_sql(dt))


def to_epoch(dt: datetime) -> float:
    """Convert ``dt`` to Unix epoch seconds."""
    return to_utc(dt).replace(tzinfo=UTC).timestamp()


def is_on_dates(date_col: ColumnOrName, dates: Collection[date]) -> Column:
    """Check whether ``date_col`` is one of ``dates``."""
    return as_column(date_col).isin([lit(str(value)).cast("date") for value in dates])


def is_valid_epoch(seconds: ColumnOrName) -> Column:
    """Check whether epoch seconds are within the supported timestamp range, years 1 to 9999."""
    return as_column(seconds).between(FIRST_EPOCH, LAST_EPOCH)


def _valid_epoch_or_null(seconds: ColumnOrName) -> Column:
    return when(is_valid_epoch(seconds), as_column(seconds))


def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; null outside the years 1 to 9999."""
    return timestamp_add("SECOND", _valid_epoch_or_null(seconds), expr(EPOCH_SQL))


def epoch_to_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a date; null outside the years 1 to 9999."""
    return date_from_unix_date(
        floor(_valid_epoch_or_null(seconds) / DAY_SECONDS).cast("int")
    )


def partition_date(seconds: ColumnOrName) -> Column:
    """Derive a partition date from epoch seconds, clamped to the years 1970 to 9999."""
    return epoch_to_date(least(greatest(seconds, lit(0)), lit(LAST_EPOCH)))


def timestamp_to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch microseconds."""
    seconds = (as_column(timestamp) - expr(EPOCH_SQL)).cast("decimal(19, 6)")
    return (seconds * MICROS).cast("long")


def micros_to_timestamp(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return timestamp_add("MICROSECOND", micros, expr(EPOCH_SQL))


def floor_to_window(seconds: ColumnOrName, width: int = WINDOW_SECONDS) -> Column:
    """Return the start of the ``width``-second tumbling window containing the given epoch seconds."""
    return epoch_to_timestamp(floor_to(seconds, width))


def exceeds_by(later: ColumnOrName, earlier: ColumnOrName, seconds: int) -> Column:
    """Check whether ``later`` is more than ``seconds`` after ``earlier``; false if either is null."""
    return coalesce(as_column(later) > try_add(earlier, lit(seconds)), lit(False))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, with six fractional digits unless they are all zero."""
    text = as_column(timestamp).cast("string")
    return when(text.contains("."), rpad(text, instr(text, ".") + 6, "0")).otherwise(
        text
    )


def format_compact_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss`` for use in file names."""
    return regexp_replace(as_column(timestamp).cast("string"), r"\..*|[-: ]", "")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd`` or up to ten digits of epoch seconds.

    Returns null for anything else, including whitespace-padded text and invalid dates.
    """
    text = as_column(text)
    datetime_pattern = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"
    return when(text.rlike(datetime_pattern), text.try_cast("timestamp_ntz")).when(
        text.rlike(r"\A\d{1,10}\z"), epoch_to_timestamp(text.try_cast("long"))
    )
