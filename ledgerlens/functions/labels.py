"""Business rules as column expressions, shared by batch and streaming jobs."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, lit, when

from ledgerlens import rules


def is_purchase_event() -> Column:
    """Check whether ``event_name`` is the purchase event, whether or not the event has an id."""
    return col("event_name") == rules.PURCHASE_EVENT


def is_reversed(statuses: Sequence[str] = rules.REVERSED_STATUSES) -> Column:
    """Check whether ``financial_status`` exactly matches a reversed status. Never returns null."""
    status = col("financial_status")
    return status.isNotNull() & status.isin(*statuses)


def is_tagged(tag: Column) -> Column:
    """Check whether a campaign tag is neither null nor ``NOT_SET``. Never returns null."""
    return tag.isNotNull() & (tag != rules.NOT_SET)


def is_granted(consent_column: str) -> Column:
    """Check whether a consent column equals ``granted``. Never returns null."""
    return col(consent_column).eqNullSafe(rules.CONSENT_GRANTED)


def channel_columns() -> list[Column]:
    """Derive ``source``, ``medium`` and ``campaign`` from UTM tags, using defaults for nulls."""
    return [
        coalesce(f"utm_{field}", lit(default)).alias(field)
        for field, default in rules.DEFAULT_CHANNEL.items()
    ]


def failure_mode(tracked: Column, ordered: Column, reversed_order: Column) -> Column:
    """Classify a row or id by its presence in tracking and the ledger, and by order status."""
    return (
        when(ordered & ~tracked, rules.SUPPRESSED)
        .when(tracked & ~ordered, rules.GHOST)
        .when(tracked & reversed_order, rules.PHANTOM)
        .otherwise(rules.VERIFIED)
    )


def integrity_status(mode: Column) -> Column:
    """Map a failure mode to its analyst-facing integrity status."""
    entries = [lit(text) for entry in rules.INTEGRITY_STATUS.items() for text in entry]
    return create_map(*entries)[mode]


def status_to_failure_mode(status: Column) -> Column:
    """Map an integrity status to its failure mode; the inverse of :func:`integrity_status`."""
    entries = [
        lit(text)
        for entry in rules.INTEGRITY_STATUS.items()
        for text in reversed(entry)
    ]
    return create_map(*entries)[status]


def counts_diverge(purchases: Column, orders: Column, threshold_pct: float) -> Column:
    """Check whether the counts differ by more than ``threshold_pct`` percent of ``orders``.

    The comparison is exact, with no rounding.
    """
    return F.abs(purchases - orders) * 100 > orders * lit(Decimal(str(threshold_pct)))
