"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand(seed)``, these values are stable across repartitioning and task retries. They are
based on MD5, so any SQL engine can reproduce them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

from ledgerlens.functions.amounts import CENT, PRICE_TYPE

RANDOM_BITS = 60


def random_bits(seed: int, salt: str, key: Column) -> Column:
    """Return a uniform integer of ``RANDOM_BITS`` bits. Different salts give independent values."""
    digest = md5(concat(lit(f"{seed}|{salt}|"), key.cast("string")))
    return conv(substring(digest, 1, RANDOM_BITS // 4), 16, 10).cast("bigint")


def random_int_below(bound: int, seed: int, salt: str, key: Column) -> Column:
    """Return a uniformly distributed integer in ``[0, bound)``."""
    return random_bits(seed, salt, key) % bound


def random_price(low: float, high: float, seed: int, salt: str, key: Column) -> Column:
    """Return a uniformly distributed price in ``[low, high]``, in one-cent increments."""
    min_cents = round(low * 100)
    max_cents = round(high * 100)
    cents = min_cents + random_int_below(max_cents - min_cents + 1, seed, salt, key)
    return (cents * lit(CENT)).cast(PRICE_TYPE)
