"""Fallback matching rules for records left unmatched by the exact id join."""

import math
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from ledgerlens import rules
from ledgerlens.functions.text import normalize_id
from ledgerlens.functions.times import floor_div, window_bound_micros
from ledgerlens.operators import nearest_pairs
from ledgerlens.operators.detectors import find_orphan_purchases, find_suppressed_orders
from ledgerlens.operators.skew import skew_lookup_join, skew_join, get_rows_per_slice
from ledgerlens.operators.totals import aggregate_by_transaction
from ledgerlens.sources.scratch import stash, materialize_with_counts

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(nearest_pairs)

# With six or more windows, the closest pending pair clears the block boundaries within two passes.
_WINDOWS_PER_BLOCK = 8

_ITEMS_PER_BUCKET = 5_000
_MIN_BUCKETS = 64


def rematch_normalized_ids(purchases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join unmatched ids that differ only by padding, case or a leading hash sign."""
    unmatched = stash(
        aggregate_by_transaction(purchases, ledger)
        .filter(col("mode").isin(rules.SUPPRESSED, rules.GHOST))
        .withColumn("normalized_id", normalize_id(col("transaction_id")))
        .filter(col("normalized_id") != "")
    )
    purchase_df = unmatched.filter(col("mode") == rules.GHOST).select(
        "transaction_id", "normalized_id", "purchase_rows"
    )
    order_df = unmatched.filter(col("mode") == rules.SUPPRESSED).select(
        col("transaction_id").alias("order_id"),
        col("normalized_id").alias("key"),
        "order_rows",
    )
    return skew_join(purchase_df, order_df, ["normalized_id"], ["key"]).select(
        "transaction_id", "order_id", "normalized_id", "purchase_rows", "order_rows"
    )


def match_leftovers_by_time(
    purchase_events: DataFrame,
    ledger: DataFrame,
    seconds: int = rules.MATCH_WINDOW_SECONDS,
) -> DataFrame:
    """Match purchase events that lack a usable id to untracked orders by amount and time."""
    events = purchase_events.select(
        "transaction_id", "event_timestamp_utc", "ga4_revenue"
    )
    orders = ledger.select("order_id", "created_at_utc", "total_price")
    return match_nearest(
        find_orphan_purchases(events, orders),
        find_suppressed_orders(events, orders),
        seconds,
    )


def match_nearest(
    events: DataFrame, orders: DataFrame, seconds: int = rules.MATCH_WINDOW_SECONDS
) -> DataFrame:
    """Match distinct events and orders one-to-one on integer amount, nearest in time first.

    Equivalent to sequential greedy matching, but without enumerating candidate pairs. Each amount's
    rows are partitioned into time blocks that are matched in parallel. Rows left unresolved near a
    boundary carry over to the next pass, which offsets the blocks by half their width. While any
    block is oversized, narrower blocks are used and pruned, as long as that keeps reducing skew.
    """
    reach = window_bound_micros(seconds)
    event_df = events.select(
        col("ga4_revenue").alias("amount"),
        unix_micros("event_timestamp_utc").alias("at"),
        lit(False).alias("is_order"),
        "transaction_id",
    )
    order_df = orders.select(
        floor("total_price").cast("bigint").alias("amount"),
        unix_micros("created_at_utc").alias("at"),
        lit(True).alias("is_order"),
        "order_id",
        unix_micros("created_at_utc").alias("order_at"),
        "total_price",
    )
    items = event_df.unionByName(order_df, allowMissingColumns=True).dropna(
        subset=["amount", "at"]
    )
    is_matched = ~col("is_order") & col("order_at").isNotNull()

    state_df, counts = materialize_with_counts(items.distinct(), open=~is_matched)
    matches = [state_df.limit(0)]
    shifted = False
    split_count = math.inf
    while counts["open"]:
        pending = state_df.filter(~is_matched)
        width = _WINDOWS_PER_BLOCK * reach
        required_splits = (
            _compute_split_count(pending, counts["open"], width)
            if split_count > 1
            else 1
        )
        split_count = required_splits if required_splits < split_count else 1
        if split_count > 1:
            pending = _prune_unmatchable_items(pending, width // split_count, reach)
        pass_result = _settle_blocks(
            pending, counts["open"], width // split_count, reach, shifted
        )
        state_df, counts = materialize_with_counts(pass_result, open=~is_matched)
        matches.append(state_df.filter(is_matched))
        shifted = not shifted
    return reduce(DataFrame.unionByName, matches).select(
        "order_id",
        timestamp_micros("order_at").alias("created_at_utc"),
        "total_price",
        "transaction_id",
        timestamp_micros("at").alias("event_timestamp_utc"),
        col("amount").alias("ga4_revenue"),
    )


def _compute_split_count(items: DataFrame, item_count: int, width: int) -> int:
    """Return the number of splits the largest block needs to meet the rows-per-slice target."""
    rows_per_slice = get_rows_per_slice(items.sparkSession)
    if item_count <= rows_per_slice:
        return 1
    block_sizes = items.groupBy("amount", floor_div(col("at"), width)).count()
    return min(
        math.ceil(block_sizes.agg(F.max("count")).first()[0] / rows_per_slice), width
    )


def _prune_unmatchable_items(items: DataFrame, width: int, reach: int) -> DataFrame:
    """Drop items that are guaranteed to stay unmatched, without affecting any match.

    A block with only events or only orders is matched from both ends inward. An item is matched
    only after all items between it and one end, and their matches are also its own candidates. It
    therefore stays unmatched if its rank from the nearer end exceeds its candidate count.
    """
    bucketed = items.withColumn("span", floor_div(col("at"), reach))
    keys = ["amount", "is_order", "span"]
    nearby_buckets = explode(sequence(col("span") - 1, col("span") + 1))
    candidate_counts = (
        bucketed.groupBy(*keys)
        .count()
        .select(
            "amount",
            (~col("is_order")).alias("is_order"),
            nearby_buckets.alias("span"),
            "count",
        )
        .groupBy(*keys)
        .agg(F.sum("count").alias("partners"))
    )
    block_window = Window.partitionBy("amount", "block")
    tie_breakers = [asc_nulls_last(name) for name in nearest_pairs.TIE_BREAKERS]
    ranks = [
        row_number().over(block_window.orderBy(direction("at"), *tie_breakers))
        for direction in (asc, desc)
    ]
    has_both_sides = F.min("is_order").over(block_window) != F.max("is_order").over(
        block_window
    )
    return (
        skew_lookup_join(bucketed, candidate_counts, keys, "inner")
        .withColumn("block", floor_div(col("at"), width))
        .withColumn("may_pair", has_both_sides | (least(*ranks) <= col("partners")))
        .filter("may_pair")
        .select(*items.columns)
    )


def _settle_blocks(
    items: DataFrame, item_count: int, width: int, reach: int, shifted: bool
) -> DataFrame:
    """Run one matching pass. Most blocks are tiny, so they are hash-bucketed to share UDF calls."""
    block_offset = pmod(col("at") + (width // 2 if shifted else 0), lit(width))
    blocked = items.withColumn("block_start", col("at") - block_offset)
    num_buckets = max(item_count // _ITEMS_PER_BUCKET, _MIN_BUCKETS)
    bucketed = blocked.withColumn(
        "bundle", pmod(xxhash64("amount", "block_start"), lit(num_buckets))
    )
    match_blocks = nearest_pairs.settle_blocks
    result = bucketed.groupBy("bundle").applyInArrow(
        lambda table: match_blocks(table, width, reach), bucketed.schema
    )
    return result.select(*items.columns)
