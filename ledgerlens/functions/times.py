"""Time arithmetic on epoch microseconds, and strict parsers for date and timestamp strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_FRACTION_PATTERN = r"(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"[+-]\d{2}:[0-5]\d"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def floor_time(instant: Column, interval_micros: int) -> Column:
    """Round a timestamp down to the start of its UTC interval of length ``interval_micros``."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(interval_micros)))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_micros(instant), MICROS_PER_DAY).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in whole seconds, truncated toward zero."""
    return call_function("div", micros_between(start, end), lit(MICROS_PER_SECOND))


def window_bound_micros(seconds: int) -> int:
    """Return the exclusive upper bound, in microseconds, of a window of ``seconds``.

    Time differences are truncated to whole seconds before comparison, so 300.9 seconds falls
    within a 300-second window.
    """
    return (seconds + 1) * MICROS_PER_SECOND


def _parse_if_matches(text: Column, pattern: str) -> Column:
    """Parse a timestamp if it matches ``pattern``. The cast rejects invalid calendar dates."""
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp_ltz"))


def parse_shard_date(text: Column) -> Column:
    """Parse a date formatted exactly like ``20210105``; return null otherwise."""
    iso_date = regexp_replace(text, r"(\d{4})(\d{2})(\d{2})", "$1-$2-$3")
    return when(text.rlike(r"\A(?!0000)\d{8}\z"), iso_date.try_cast("date"))


def parse_iso_time(text: Column) -> Column:
    """Read exactly ``2021-01-05T10:00:00Z``; anything else is null."""
    return _parse_if_matches(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z")


def parse_ledger_time(text: Column) -> Column:
    """Read ``2021-01-05 10:00:00.123456+00:00``, the fraction optional; anything else is null."""
    return _parse_if_matches(
        text, f"{_DATE_PATTERN} {_TIME_PATTERN}{_FRACTION_PATTERN}{_OFFSET_PATTERN}"
    )


def parse_export_time(text: Column) -> Column:
    """Parse a timestamp ending in `` UTC``, ``Z``, an offset or no suffix (treated as UTC)."""
    naive_pattern = f"{_DATE_PATTERN}[ T]{_TIME_PATTERN}{_FRACTION_PATTERN}"
    normalized = regexp_replace(text, rf"\A({naive_pattern})(?: UTC)?\z", "$1Z")
    return _parse_if_matches(normalized, f"{naive_pattern}(?:Z|{_OFFSET_PATTERN})")
