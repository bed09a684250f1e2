"""Probabilistic record linkage for purchases and orders that no deterministic rule matched.

Implements the Fellegi-Sunter model (1969). Each comparison has weight log(m / u), where m is the
probability of its outcome among true matches and u among random pairs. Nulls have zero weight.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    floor,
    lit,
    regexp_replace,
    struct,
    unix_micros,
    when,
)

from ledgerlens.functions.amounts import PRICE_TYPE, null_to_zero, total
from ledgerlens.functions.params import param
from ledgerlens.functions.text import empty_to_null, normalize_id
from ledgerlens.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_div,
)
from ledgerlens.operators.matching import match_leftovers_by_time
from ledgerlens.operators.ordered import BlockedWindow
from ledgerlens.operators.skew import skew_lookup_join
from ledgerlens.operators.staging import flatten_purchase_events
from ledgerlens.operators.timing import estimate_clock_offset
from ledgerlens.operators.totals import aggregate_by_transaction
from ledgerlens.sources.scratch import stash, materialize_with_counts

MIN_PROBABILITY = 0.8

# Compared for equality: the digits of the id, the amount in whole dollars, and the browser.
FIELDS = ("digits", "amount", "browser")

# Upper bounds of the time gap buckets, in seconds. One extra bucket holds all larger gaps.
GAP_BOUNDS = (15, 60, 300, 3600)

_PURCHASE_KEY = ("transaction_id", "event_timestamp_utc", "ga4_revenue")
_ORDER_KEY = ("order_id", "created_at_utc", "total_price")
_ANY, _MISSING = "*", "?"


@dataclass(frozen=True)
class MatchWeights:
    """Prior log odds of a match, and the weight that each comparison outcome adds."""

    prior: float
    agree: dict[str, float]
    differ: dict[str, float]
    gap: list[float]


def link_unmatched_records(
    events: DataFrame, ledger: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return one-to-one links between purchases and orders, with their comparison results.

    Each unmatched purchase selects its highest-weight order, then each order keeps its most
    probable purchase. Probabilities are normalized across the candidate orders of a purchase.
    """
    if not 0 < min_probability < 1:
        raise ValueError(
            f"min_probability must lie between 0 and 1, not {min_probability}"
        )
    orders = _prepare_orders(ledger)
    purchases = _prepare_purchases(events, orders)
    rule_matches = stash(match_leftovers_by_time(purchases, orders))
    unmatched_purchases = stash(
        _find_unmatched(purchases, _PURCHASE_KEY, orders, rule_matches)
    )
    unmatched_orders = stash(
        _find_unmatched(orders, _ORDER_KEY, purchases, rule_matches)
    )
    weights = fit_match_weights(
        _find_exact_id_pairs(purchases, orders),
        rule_matches,
        unmatched_purchases,
        unmatched_orders,
    )

    candidates = _candidates(
        unmatched_purchases, unmatched_orders, weights, min_probability
    )
    best_per_purchase = (
        candidates.withColumn("weight", _match_log_odds(weights))
        .groupBy("purchase")
        .agg(
            F.max(struct("weight", -F.abs(_time_gap()), "order")).alias("best"),
            F.sum(col("order.rivals") * exp("weight")).alias("all_odds"),
        )
        .select("purchase", "best.order", "best.weight", "all_odds")
        .withColumn("probability", F.round(exp("weight") / (1 + col("all_odds")), 9))
        .filter(col("probability") >= min_probability)
    )
    best_match = F.max(struct("probability", "weight", -F.abs(_time_gap()), "purchase"))
    links = (
        best_per_purchase.groupBy("order")
        .agg(best_match.alias("best"))
        .select("order", "best.*")
    )
    return links.select(
        *[f"purchase.{name}" for name in _PURCHASE_KEY],
        *[f"order.{name}" for name in _ORDER_KEY],
        (_time_gap() / MICROS_PER_SECOND).alias("lag_seconds"),
        *[_field_agrees(field).alias(f"same_{field}") for field in FIELDS],
        col("weight").alias("match_weight"),
        col("probability").alias("match_probability"),
    )


def fit_match_weights(
    exact_id_pairs: DataFrame,
    rule_matches: DataFrame,
    purchases: DataFrame,
    orders: DataFrame,
) -> MatchWeights:
    """Estimate m from known matches and u from chance agreement among unmatched records.

    Pairs matched by id always agree on it, so m for the id digits comes from the pairs matched by
    amount and time. The prior assumes that half of the smaller input has a match.
    """
    outcomes = {field: _field_agrees(field) for field in FIELDS}
    outcomes |= {
        str(bound): F.abs(_time_gap()) <= bound * MICROS_PER_SECOND
        for bound in GAP_BOUNDS
    }
    m = _estimate_outcome_rates(exact_id_pairs, outcomes)
    m |= _estimate_outcome_rates(
        rule_matches,
        {
            "digits": _extract_digits(col("transaction_id"))
            == _extract_digits(col("order_id"))
        },
    )
    u, max_record_count = _estimate_u_probabilities(purchases, orders)

    def to_bucket_probabilities(rates: dict[str, float]) -> list[float]:
        cumulative = [0.0, *(rates[str(bound)] for bound in GAP_BOUNDS), 1.0]
        return [max(upper - lower, 1e-9) for lower, upper in pairwise(cumulative)]

    # Candidate generation requires agree >= differ, and weights that never increase with the gap.
    return MatchWeights(
        prior=math.log(0.5 / max(max_record_count, 1)),
        agree={field: max(math.log(m[field] / u[field]), 0.0) for field in FIELDS},
        differ={
            field: min(math.log((1 - m[field]) / (1 - u[field])), 0.0)
            for field in FIELDS
        },
        gap=_make_non_increasing(
            [
                math.log(a / b)
                for a, b in zip(to_bucket_probabilities(m), to_bucket_probabilities(u))
            ]
        ),
    )


def _make_non_increasing(weights: list[float]) -> list[float]:
    return list(accumulate(reversed(weights), max))[::-1]


def _extract_digits(text: Column) -> Column:
    return empty_to_null(regexp_replace(text, r"\A[\D0]+|\D", ""))


def _prepare_orders(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        *_ORDER_KEY,
        "financial_status",
        normalize_id(col("order_id")).alias("normalized_id"),
        _extract_digits(col("order_id")).alias("digits"),
        floor("total_price").cast("string").alias("amount"),
        "browser",
        unix_micros("created_at_utc").alias("at"),
    )


def _prepare_purchases(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Flatten purchases, reading id and amount from any value slot, and correct stream clock offsets."""
    coalesced_id = coalesce(
        param("transaction_id"), param("transaction_id", "int_value").cast("string")
    )
    slots = ("int_value", "double_value", "string_value")
    coalesced_amount = coalesce(
        *[param("value", slot).try_cast(PRICE_TYPE) for slot in slots]
    )
    extra_columns = [
        normalize_id(col("transaction_id")).alias("normalized_id"),
        _extract_digits(coalesced_id).alias("digits"),
        floor(coalesced_amount).cast("string").alias("amount"),
        "device.browser",
        "stream_id",
    ]
    flattened = flatten_purchase_events(events, carry=extra_columns)
    purchases = stash(
        flattened.select(*_PURCHASE_KEY, "normalized_id", *FIELDS, "stream_id")
    )
    offsets, offset_counts = materialize_with_counts(
        estimate_clock_offset(purchases.dropna(subset="transaction_id"), orders).select(
            "stream_id", "offset_hours"
        )
    )
    with_offsets = skew_lookup_join(
        purchases, offsets, ["stream_id"], fact_count=offset_counts["rows"]
    )
    offset_micros = null_to_zero("offset_hours").cast("bigint") * MICROS_PER_HOUR
    return with_offsets.withColumn(
        "at", unix_micros("event_timestamp_utc") + offset_micros
    )


def _find_unmatched(
    records: DataFrame,
    key_columns: tuple[str, ...],
    other_side: DataFrame,
    rule_matches: DataFrame,
) -> DataFrame:
    """Return the distinct records not matched by exact id, normalized id or the time rule."""
    known_ids = other_side.select("normalized_id").distinct()
    unmatched_by_id = skew_lookup_join(
        records, known_ids, ["normalized_id"], "left_anti"
    )
    deduplicated = (
        unmatched_by_id.select(*key_columns, *FIELDS, "at")
        .distinct()
        .withColumn("key", struct(*key_columns))
    )
    matched_keys = rule_matches.select(struct(*key_columns).alias("key"))
    return deduplicated.join(matched_keys, "key", "left_anti").drop("key")


def _find_exact_id_pairs(purchases: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``purchase`` and ``order`` structs for ids with exactly one purchase and one order."""
    record = struct(*FIELDS, "at")
    return aggregate_by_transaction(
        purchases.dropna(subset="transaction_id"),
        orders,
        purchase=F.min(when(col("is_purchase"), record)),
        order=F.min(when(~col("is_purchase"), record)),
    ).filter((col("purchase_rows") == 1) & (col("order_rows") == 1))


def _field_agrees(field: str) -> Column:
    return col(f"purchase.{field}") == col(f"order.{field}")


def _time_gap() -> Column:
    return col("order.at") - col("purchase.at")


def _estimate_outcome_rates(
    pairs: DataFrame, outcomes: dict[str, Column]
) -> dict[str, float]:
    """Return the Laplace-smoothed rate at which each outcome is true, ignoring nulls."""
    rates = [
        ((count_if(outcome) + 1) / (count(outcome) + 2)).alias(name)
        for name, outcome in outcomes.items()
    ]
    return pairs.agg(*rates).first().asDict()


def _estimate_u_probabilities(
    purchases: DataFrame, orders: DataFrame
) -> tuple[dict[str, float], int]:
    """Return the u probabilities, estimated from value counts, and the size of the larger input.

    The probability that two timestamps are within a bound is approximated by the probability that
    they fall in the same bucket of twice that width.
    """
    comparison_values = {field: col(field) for field in FIELDS}
    comparison_values |= {
        str(bound): floor_div(col("at"), 2 * bound * MICROS_PER_SECOND)
        for bound in GAP_BOUNDS
    }
    columns = [
        value.cast("string").alias(name) for name, value in comparison_values.items()
    ]
    counts = (
        purchases.select(lit(True).alias("own"), *columns)
        .union(orders.select(lit(False), *columns))
        .unpivot("own", list(comparison_values), "name", "value")
        .dropna()
        .groupBy("name", "value")
        .agg(count_if("own").alias("a"), count_if(~col("own")).alias("b"))
        .groupBy("name")
        .agg(total(col("a").cast("double") * col("b")), total("a"), total("b"))
        .collect()
    )
    probabilities = dict.fromkeys(comparison_values, 0.5) | {
        name: (n_agreeing + 1) / (n_purchases * n_orders + 2)
        for name, n_agreeing, n_purchases, n_orders in counts
    }
    return probabilities, max(
        (max(n_purchases, n_orders) for *_, n_purchases, n_orders in counts), default=0
    )


def _match_log_odds(weights: MatchWeights) -> Column:
    """Return a pair's match log odds. An order with no timestamp falls in the largest gap bucket."""
    gap_weight = lit(weights.gap[-1])
    for bound, weight in reversed(list(zip(GAP_BOUNDS, weights.gap))):
        gap_weight = when(
            F.abs(_time_gap()) <= bound * MICROS_PER_SECOND, weight
        ).otherwise(gap_weight)
    field_weights = [
        when(_field_agrees(field), weights.agree[field])
        .when(~_field_agrees(field), weights.differ[field])
        .otherwise(0.0)
        for field in FIELDS
    ]
    return sum(field_weights, gap_weight + weights.prior)


def _candidates(
    purchases: DataFrame,
    orders: DataFrame,
    weights: MatchWeights,
    min_probability: float,
) -> DataFrame:
    """Return distinct ``(purchase, order)`` pairs that include each purchase's highest-weight order.

    Among orders with the same comparison outcomes, the nearest in time has the highest weight. So
    for each blocking key that could reach the threshold, only the nearest order before and after
    the purchase is needed. These are as-of lookups, regardless of how many orders share its amount.
    """
    keyed_purchases = _expand_purchase_blocking_keys(
        purchases, weights, math.log(min_probability / (1 - min_probability))
    )
    keyed_orders = skew_lookup_join(
        _expand_order_blocking_keys(orders),
        keyed_purchases.select(*FIELDS).distinct(),
        FIELDS,
        "left_semi",
    )
    candidate_orders = keyed_orders.groupBy(*FIELDS, "at").agg(
        F.max("order").alias("order")
    )
    bidirectional = stash(
        keyed_purchases.unionByName(candidate_orders, allowMissingColumns=True)
    ).withColumn("direction", explode(lit([1, -1])))
    position = col("at") * col("direction")
    order_sort_key = when(col("order").isNotNull(), struct(-position, "order"))
    window = BlockedWindow(
        [*FIELDS, "direction"],
        position,
        10 * MICROS_PER_MINUTE,
        col("purchase").isNotNull(),
    )
    with_nearest = window.minima(bidirectional, nearest=order_sort_key)
    return with_nearest.select("purchase", "nearest.order").dropna().distinct()


def _expand_purchase_blocking_keys(
    purchases: DataFrame, weights: MatchWeights, min_log_odds: float
) -> DataFrame:
    """Explode each purchase into the blocking keys that could reach ``min_log_odds``.

    Each field of a key holds the purchase's value, ``_MISSING`` or ``_ANY``.
    """
    expanded = purchases.select(
        struct("*").alias("purchase"),
        "at",
        lit(weights.prior + weights.gap[0]).alias("hope"),
    )
    for field in FIELDS:
        key_value = _blocking_key_value("purchase", field)
        key_variants = array(
            key_value, when(key_value.isNotNull(), _MISSING), lit(_ANY)
        )
        field_weight = (
            when(col(field) == key_value, weights.agree[field])
            .when(key_value.isNotNull() & (col(field) == _ANY), weights.differ[field])
            .otherwise(0.0)
        )
        expanded = expanded.withColumn(field, explode(key_variants)).withColumn(
            "hope", col("hope") + field_weight
        )
    return (
        expanded.dropna(subset=FIELDS).filter(col("hope") >= min_log_odds).drop("hope")
    )


def _expand_order_blocking_keys(orders: DataFrame) -> DataFrame:
    """Explode each order into every blocking key that it matches.

    Orders with identical comparison values collapse into one, with their count in ``rivals``.
    """
    deduplicated = orders.groupBy(*FIELDS, "at").agg(
        F.max(struct(*_ORDER_KEY)).alias("key"), count("*").alias("rivals")
    )
    order = struct("key.*", *FIELDS, "at", "rivals")
    expanded = deduplicated.select(order.alias("order"), null_to_zero("at").alias("at"))
    for field in FIELDS:
        key_value = coalesce(_blocking_key_value("order", field), lit(_MISSING))
        expanded = expanded.withColumn(field, explode(array(key_value, lit(_ANY))))
    return expanded


def _blocking_key_value(side: str, field: str) -> Column:
    """Prefix a field's value so that it cannot collide with ``_ANY`` or ``_MISSING``."""
    return concat(lit("="), f"{side}.{field}")
