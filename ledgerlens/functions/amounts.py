"""Money and percentage expressions. Money uses decimals so sums do not depend on partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when

PRICE_TYPE = "decimal(18,2)"
MONEY_TYPE = "decimal(38,2)"
CENT = Decimal("0.01")

_DECIMAL_PATTERN = r"\A-?\d{1,16}(?:\.\d{1,2})?\z"


def parse_price(text: Column) -> Column:
    """Parse a plain decimal string with at most two decimal places; return null otherwise."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(PRICE_TYPE))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def null_to_zero(amount: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(amount, lit(0))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``; return 0 if there are no non-null values."""
    amount = col(amount) if isinstance(amount, str) else amount
    return null_to_zero(F.sum(amount if where is None else when(where, amount)))


def sum_money(amount: Column | str, where: Column | None = None) -> Column:
    """Aggregate with :func:`total` and cast the result to ``MONEY_TYPE``."""
    return total(amount, where).cast(MONEY_TYPE)


def percent(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` without rounding, or null when ``whole`` is 0."""
    return try_divide(part.cast("double") * 100, whole.cast("double"))


def rounded_percent(part: Column, whole: Column, places: int) -> Column:
    """Return :func:`percent` of two integers, rounded half away from zero.

    Uses integer arithmetic because a double cannot distinguish an exact tie from a near tie.
    """
    scale = 10**places
    numerator, denominator = (
        F.abs(number.cast("decimal(20,0)")) for number in (part, whole)
    )
    magnitude = call_function(
        "div", numerator * (200 * scale) + denominator, denominator * 2
    )
    signed = when((part < 0) != (whole < 0), -magnitude).otherwise(magnitude)
    return when(whole != 0, signed / scale)
