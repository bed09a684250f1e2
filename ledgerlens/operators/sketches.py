"""Cheap estimates from mergeable sketches, for checks between full reconciliations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    explode,
    expr,
    getbit,
    inline,
    least,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    spark_partition_id,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_micros,
    when,
    xxhash64,
)

from ledgerlens.functions.amounts import total
from ledgerlens.functions.labels import is_purchase_event
from ledgerlens.functions.params import param
from ledgerlens.functions.times import MICROS_PER_MINUTE, MICROS_PER_SECOND, floor_div
from ledgerlens.operators.ordered import BlockedWindow
from ledgerlens.operators.skew import skew_lookup_join, skew_join
from ledgerlens.sources.scratch import stash

# A theta sketch of 2**bits entries has a standard error of 2**(-bits / 2): 0.8% and 0.4% here.
# Unlike HyperLogLog, its estimate does not depend on row order.
REACH_SKETCH_BITS = 14
OVERLAP_SKETCH_BITS = 16

WHOLE_PERIOD = "all"
LAG_PERCENTILES = (1, 50, 90, 95, 99)

# Approximating a distribution with this many evenly spaced quantiles adds at most 0.1% rank error.
_QUANTILE_POINTS = 500

# Table-wide sketches are pre-aggregated in this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def build_daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a distinct-visitor sketch per traffic source and shard date."""
    return events.groupBy(
        col("traffic_source.source").alias("source"), "event_date"
    ).agg(
        count("*").alias("events"),
        _distinct_sketch(col("user_pseudo_id"), REACH_SKETCH_BITS).alias(
            "visitor_sketch"
        ),
    )


def estimate_channel_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors per source, by date and overall, from daily sketches."""
    period_sketches = sketches.groupBy("source").agg(
        lit(WHOLE_PERIOD).alias("event_date"),
        F.sum("events").alias("events"),
        theta_union_agg("visitor_sketch", REACH_SKETCH_BITS).alias("visitor_sketch"),
    )
    visitors = theta_sketch_estimate("visitor_sketch").alias("visitors")
    return sketches.unionByName(period_sketches).select(
        "source", "event_date", "events", visitors
    )


def estimate_id_overlap(purchases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Estimate both systems' distinct, shared and unmatched id counts without shuffling ids."""
    ids = purchases.select(col("transaction_id").alias("purchase")).unionByName(
        ledger.select(col("order_id").alias("order")), allowMissingColumns=True
    )
    sides = ("purchase", "order")
    partial_sketches = ids.groupBy(_merge_group()).agg(
        *[count(side).alias(f"{side}_rows") for side in sides],
        *[
            _distinct_sketch(col(side), OVERLAP_SKETCH_BITS).alias(side)
            for side in sides
        ],
    )
    merged = partial_sketches.agg(
        *[total(f"{side}_rows").alias(f"{side}_rows") for side in sides],
        *[theta_union_agg(side, OVERLAP_SKETCH_BITS).alias(side) for side in sides],
    )
    id_sets = {
        "purchase_ids": col("purchase"),
        "order_ids": col("order"),
        "shared_ids": theta_intersection("purchase", "order"),
        "suppressed_ids": theta_difference("order", "purchase"),
        "ghost_ids": theta_difference("purchase", "order"),
    }
    estimates = [
        theta_sketch_estimate(sketch).alias(name) for name, sketch in id_sets.items()
    ]
    return merged.select("purchase_rows", "order_rows", *estimates)


def estimate_hot_keys(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find transaction and visitor ids with at least ``min_share`` of their key type's rows.

    The frequent-items sketch is accurate to a tenth of that share. A cutoff at 75% of
    ``min_share`` therefore reports every such id and none below half the share.
    """
    max_items_tracked = int(30 / min_share)
    keys = events.select(
        when(is_purchase_event(), param("transaction_id")).alias("transaction"),
        col("user_pseudo_id").alias("visitor"),
    )
    partial_sketches = (
        keys.unpivot([], ["transaction", "visitor"], "kind", "key_value")
        .dropna()
        .groupBy("kind", _merge_group())
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(key_value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    merged = partial_sketches.groupBy("kind").agg(
        F.sum("rows").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})")
    key_counts = merged.select(
        "kind", inline(top_k).alias("key_value", "estimated_rows"), "total_rows"
    )
    return key_counts.filter(
        col("estimated_rows") >= col("total_rows") * min_share * 0.75
    )


def estimate_match_lag_quantiles(
    purchases: DataFrame,
    ledger: DataFrame,
    percentiles: Sequence[int] = LAG_PERCENTILES,
) -> DataFrame:
    """Estimate lag percentiles (order minus event time) of all same-id pairs per ``stream_id``.

    Each id's timestamps are first downsampled on both sides, so a hot key's pairs are weighted
    rather than enumerated. Every result is an observed lag, with a rank error of at most 0.4
    percentage points.
    """
    purchase_times = purchases.select(
        "transaction_id",
        "stream_id",
        unix_micros("event_timestamp_utc").alias("tracked_at"),
    )
    order_times = ledger.select(
        "order_id", unix_micros("created_at_utc").alias("ordered_at")
    )
    pairs = skew_join(
        _downsample_by_time(
            purchase_times, ["transaction_id", "stream_id"], "tracked_at", "purchases"
        ),
        _downsample_by_time(order_times.dropna(), ["order_id"], "ordered_at", "orders"),
        ["transaction_id"],
        ["order_id"],
    )
    # The quantile sketch does not support weights, so decompose each weight into powers of two
    # and sketch each power separately.
    weight = col("purchases") * col("orders")
    by_power = pairs.select(
        "stream_id",
        (col("ordered_at") - col("tracked_at")).alias("lag"),
        weight.alias("weight"),
        explode(sequence(lit(0), length(F.bin(weight)) - 1)).alias("power"),
    ).filter(getbit("weight", col("power")) == 1)
    points = _compress_weighted_values(
        by_power, ["stream_id", "power"], "lag", "lags"
    ).withColumn("weight", call_function("shiftleft", col("lags"), col("power")))

    stream_window = Window.partitionBy("stream_id")
    ranked = points.select(
        "stream_id",
        "lag",
        F.sum("weight").over(stream_window).alias("pairs"),
        F.sum("weight").over(stream_window.orderBy("lag")).alias("at_or_below"),
    )
    return (
        ranked.withColumn("percentile", explode(lit(list(percentiles))))
        .filter(col("at_or_below") / col("pairs") >= col("percentile") / 100)
        .groupBy("stream_id", "percentile", "pairs")
        .agg((F.min("lag") / MICROS_PER_SECOND).alias("lag_seconds"))
    )


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _distinct_sketch(column: Column, bits: int) -> Column:
    """Build a theta sketch of a string column, hashed first as the sketch skips empty strings."""
    return theta_sketch_agg(when(column.isNotNull(), xxhash64(column)), bits)


def _compress_weighted_values(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Summarize each group as evenly spaced quantiles whose weights sum to its row count."""
    midpoints = [(index + 0.5) / _QUANTILE_POINTS for index in range(_QUANTILE_POINTS)]
    # Parsing one expression is much faster than building hundreds of literals.
    ranks = expr(f"array{tuple(midpoints)}").cast("array<double>")
    groups = df.groupBy(*keys).agg(
        count("*").alias("size"),
        percentile_approx(value_col, ranks, 10_000).alias("points"),
    )
    points = groups.select(
        *keys, "size", posexplode("points").alias("index", value_col)
    )

    def count_rows_before(index: Column) -> Column:
        return floor_div(index * col("size") + _QUANTILE_POINTS // 2, _QUANTILE_POINTS)

    weight = count_rows_before(col("index") + 1) - count_rows_before(col("index"))
    return points.select(*keys, value_col, weight.alias(weight_col)).filter(
        col(weight_col) > 0
    )


def _downsample_by_time(
    df: DataFrame, keys: Sequence[str], time_col: str, weight_col: str
) -> DataFrame:
    """Sample every n-th row per group in time order, weighted by how many rows it represents.

    The step n is ``ceil(group size / (2 * _QUANTILE_POINTS))``.
    """
    timestamp_counts = stash(df.groupBy(*keys, time_col).count())
    group_sizes = timestamp_counts.groupBy(*keys).agg(F.sum("count").alias("size"))
    ranked = BlockedWindow(keys, col(time_col), 10 * MICROS_PER_MINUTE).sums(
        skew_lookup_join(timestamp_counts, group_sizes, keys), rank=col("count")
    )
    step = ceil(col("size") / (2 * _QUANTILE_POINTS))

    def round_rank(rank: Column) -> Column:
        nearest = least(F.round(rank / step).cast("bigint") * step, col("size"))
        return when(rank == col("size"), rank).otherwise(nearest)

    weight = round_rank(col("rank")) - round_rank(col("rank") - col("count"))
    return stash(
        ranked.select(*keys, time_col, weight.alias(weight_col)).filter(
            col(weight_col) > 0
        )
    )
