"""Look up values in an event's ``event_params`` key-value array.

Lookups use ``array_position`` on the keys rather than a lambda over the entries. This keeps them
inside whole-stage code generation and lets the Parquet reader prune unused value fields.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    concat_ws,
    get,
    lit,
    reverse,
    when,
)

VALUE_FIELDS = ("string_value", "int_value", "double_value")
_KEYS = "event_params.key"


def param(key: str, field: str = "string_value") -> Column:
    """Return ``field`` from the first entry that exactly matches ``key``, or null if missing."""
    if field not in VALUE_FIELDS:
        raise ValueError(f"slot must be one of {VALUE_FIELDS}, not {field!r}")
    index = (array_position(_KEYS, key) - 1).cast("int")
    return get(f"event_params.value.{field}", index)


def tracked_revenue() -> Column:
    """Return the revenue used in reports: only the ``int_value`` field of the ``value`` param."""
    return param("value", "int_value")


def has_duplicate_key(key: str) -> Column:
    """Check whether ``key`` occurs more than once in ``event_params``. Never returns null."""
    first_pos = array_position(_KEYS, key)
    last_pos = array_size(_KEYS) + 1 - array_position(reverse(_KEYS), key)
    return coalesce((first_pos > 0) & (first_pos < last_pos), lit(False))


def repeated_keys(keys: Iterable[str]) -> Column:
    """Return the duplicated keys among ``keys`` as a comma-separated string, empty if none."""
    return concat_ws(",", *[when(has_duplicate_key(key), key) for key in keys])


def has_any_duplicate_key() -> Column:
    """Check whether ``event_params`` has any duplicate non-null key. Never returns null."""
    keys = array_compact(_KEYS)
    return coalesce(array_size(keys) > array_size(array_distinct(keys)), lit(False))
