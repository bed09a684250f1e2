"""Flatten nested events into purchases. Everything except deduplication also supports streaming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    lit,
    timestamp_micros,
    to_utc_timestamp,
)

from ledgerlens.functions.labels import is_purchase_event
from ledgerlens.functions.ordering import first_by
from ledgerlens.functions.params import param, repeated_keys
from ledgerlens.functions.times import MICROS_PER_HOUR

ParamColumns = Mapping[str, tuple[str, str]]

PURCHASE_PARAMS: ParamColumns = {
    "transaction_id": ("transaction_id", "string_value"),
    "ga4_revenue": ("value", "int_value"),
    "utm_source": ("utm_source", "string_value"),
    "utm_medium": ("utm_medium", "string_value"),
    "utm_campaign": ("utm_campaign", "string_value"),
}

PURCHASE_COLUMNS = (
    "transaction_id",
    "ga4_revenue",
    "event_date",
    "event_timestamp_utc",
    "session_source",
    "session_medium",
    "utm_source",
    "utm_medium",
    "utm_campaign",
)


def duplicate_param_keys(params: ParamColumns) -> Column:
    """Return the ``params`` keys duplicated in an event, comma-separated, or an empty string."""
    return repeated_keys(dict.fromkeys(key for key, _ in params.values()))


def extract_params(
    events: DataFrame, params: ParamColumns, strict: bool = False
) -> DataFrame:
    """Add a column for each ``name: (key, field)``, taken from the key's first entry.

    With ``strict``, the job fails instead if any of these keys is duplicated within an event.
    """
    if strict:
        duplicate_keys = duplicate_param_keys(params)
        message = concat(lit("an event repeats the parameter "), duplicate_keys)
        events = events.filter(assert_true(duplicate_keys == "", message).isNull())
    return events.withColumns(
        {name: param(key, field) for name, (key, field) in params.items()}
    )


def normalize_event_time(
    events: DataFrame,
    column: str = "event_timestamp",
    offset_hours: int = 0,
    zone: str | None = None,
    into: str = "event_timestamp_utc",
) -> DataFrame:
    """Add a UTC timestamp column converted from epoch microseconds.

    For a source that logs local time, pass either a fixed ``offset_hours`` to add or its ``zone``,
    which accounts for daylight saving. Nonexistent or ambiguous local times use the earlier offset.
    """
    if zone and offset_hours:
        raise ValueError("give offset_hours or zone, not both")
    timestamp = timestamp_micros(
        col(column) + offset_hours * MICROS_PER_HOUR if offset_hours else column
    )
    return events.withColumn(
        into, to_utc_timestamp(timestamp, zone) if zone else timestamp
    )


def flatten_purchase_events(
    events: DataFrame,
    extra_params: ParamColumns | None = None,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Flatten all purchase events, including those without a transaction id.

    ``extra_params`` lists more parameters to extract and ``carry`` lists columns to pass through.
    """
    extra_params = extra_params or {}
    flattened = extract_params(
        events.filter(is_purchase_event()), {**PURCHASE_PARAMS, **extra_params}
    )
    session_cols = {
        f"session_{field}": col(f"traffic_source.{field}")
        for field in ("source", "medium")
    }
    flattened = normalize_event_time(flattened).withColumns(session_cols)
    return flattened.select(*PURCHASE_COLUMNS, *extra_params, *carry)


def stage_purchases(
    events: DataFrame,
    extra_params: ParamColumns | None = None,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Flatten purchases that have a transaction id, without cleaning strings or deduplicating."""
    return flatten_purchase_events(events, extra_params, carry).filter(
        col("transaction_id").isNotNull()
    )


def dedupe_purchases(purchases: DataFrame) -> DataFrame:
    """Keep the earliest purchase per id, breaking ties by the remaining columns in order."""
    id_and_time_cols = ("transaction_id", "event_timestamp_utc")
    sort_cols = [
        "event_timestamp_utc",
        *[name for name in purchases.columns if name not in id_and_time_cols],
    ]
    earliest = purchases.groupBy("transaction_id").agg(
        first_by(sort_cols).alias("kept")
    )
    flattened = earliest.select(
        "transaction_id", *[f"kept.{name}" for name in sort_cols]
    )
    return flattened.select(*purchases.columns)
