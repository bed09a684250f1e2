"""Estimate clock offsets between the tracker and the shop, and evaluate match window sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from ledgerlens import rules
from ledgerlens.functions.amounts import null_to_zero, total
from ledgerlens.functions.labels import failure_mode, is_reversed
from ledgerlens.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
    window_bound_micros,
)
from ledgerlens.operators.ordered import BlockedWindow
from ledgerlens.operators.reconcile import reconcile_within
from ledgerlens.operators.skew import skew_lookup_join
from ledgerlens.operators.totals import aggregate_by_transaction
from ledgerlens.sources.scratch import stash

MAX_OFFSET_HOURS = 14
SWEEP_WINDOWS = (30, 60, 300, 900, 3600, 21600)


def estimate_clock_offset(
    purchases: DataFrame,
    ledger: DataFrame,
    window_seconds: int = rules.MATCH_WINDOW_SECONDS,
) -> DataFrame:
    """Per ``stream_id``, estimate the whole hours to add to event times to match the most orders.

    Only ids with exactly one purchase and one order are used. The window is much shorter than an
    hour, so a pair can only match at the offset nearest to its lag. Ties prefer the smaller
    absolute offset, then the negative one.
    """
    if 2 * window_bound_micros(window_seconds) > MICROS_PER_HOUR:
        raise ValueError("the window must be shorter than half an hour")
    pairs = aggregate_by_transaction(
        purchases,
        ledger,
        stream_id=F.min("stream_id"),
        lag=unix_micros(F.min("created_at_utc"))
        - unix_micros(F.min("event_timestamp_utc")),
    ).filter(
        (col("purchase_rows") == 1) & (col("order_rows") == 1) & col("lag").isNotNull()
    )
    nearest_hour = floor_div(col("lag") + MICROS_PER_HOUR // 2, MICROS_PER_HOUR)
    in_window = F.abs(
        col("lag") - nearest_hour * MICROS_PER_HOUR
    ) < window_bound_micros(window_seconds)
    candidate_offset = when(
        in_window & (F.abs(nearest_hour) <= MAX_OFFSET_HOURS), nearest_hour
    )
    offset_counts = pairs.groupBy("stream_id", candidate_offset.alias("shift")).count()
    offset, count = col("shift"), col("count")
    best = F.min(when(offset.isNotNull(), struct(-count, F.abs(offset), offset, count)))
    return offset_counts.groupBy("stream_id").agg(
        total(count).alias("pairs"),
        null_to_zero(best["shift"]).cast("int").alias("offset_hours"),
        total(count, offset == 0).alias("fit_unshifted"),
        null_to_zero(best["count"]).alias("fit_shifted"),
    )


def clock_offsets(
    purchases: DataFrame,
    ledger: DataFrame,
    window_seconds: int = rules.MATCH_WINDOW_SECONDS,
) -> DataFrame:
    """Run :func:`estimate_clock_offset`, defaulting to zero for streams with no usable pairs."""
    streams = purchases.select("stream_id").distinct()
    estimates = estimate_clock_offset(purchases, ledger, window_seconds)
    return streams.join(estimates, "stream_id", "left").fillna(0, estimates.columns[1:])


def reconcile_corrected(
    purchases: DataFrame,
    ledger: DataFrame,
    offsets: DataFrame,
    window_seconds: int = rules.MATCH_WINDOW_SECONDS,
) -> DataFrame:
    """Reconcile within the window after adding each stream's ``offset_hours`` to its event times.

    A pair is flagged ``rescued`` if it would have been two discrepancies without the correction.
    """
    stream_offsets = offsets.select("stream_id", "offset_hours")
    offset_micros = col("offset_hours").cast("bigint") * MICROS_PER_HOUR
    corrected = skew_lookup_join(
        purchases, stream_offsets, ["stream_id"], fact_count=offsets.count()
    ).withColumn(
        "event_timestamp_utc",
        timestamp_micros(unix_micros("event_timestamp_utc") + offset_micros),
    )
    reconciled = reconcile_within(
        corrected, ledger, window_seconds, carry=stream_offsets.columns
    )
    transaction_id = col("ga4_transaction_id")
    order_id = col("shopify_order_id")
    uncorrected_lag = (
        micros_between("event_timestamp_utc", "shopify_created_at_utc") + offset_micros
    )
    return reconciled.select(
        transaction_id.alias("transaction_id"),
        *stream_offsets.columns,
        col("event_timestamp_utc").alias("corrected_at"),
        "ga4_revenue",
        order_id.alias("order_id"),
        col("shopify_created_at_utc").alias("created_at_utc"),
        col("shopify_total_price").alias("total_price"),
        failure_mode(
            transaction_id.isNotNull(), order_id.isNotNull(), is_reversed()
        ).alias("mode"),
        (F.abs(uncorrected_lag) >= window_bound_micros(window_seconds))
        .eqNullSafe(True)
        .alias("rescued"),
    )


def sweep_match_windows(
    purchases: DataFrame, ledger: DataFrame, windows: Sequence[int] = SWEEP_WINDOWS
) -> DataFrame:
    """Count matched pairs and unmatched rows per window size, without materializing the pairs.

    Ids with one distinct timestamp per side need only a lag check. The rest use a sweep line.
    """
    purchase_times = purchases.select(
        "transaction_id",
        unix_micros("event_timestamp_utc").alias("at"),
        lit(True).alias("own"),
    )
    order_times = ledger.dropna(subset="order_id").select(
        "order_id", unix_micros("created_at_utc"), lit(False)
    )
    timestamp_counts = stash(
        purchase_times.union(order_times)
        .groupBy("transaction_id", "at")
        .agg(count_if("own").alias("purchases"), count_if(~col("own")).alias("orders"))
    )
    exploded_windows = explode(lit(sorted(set(windows)))).alias("window_seconds")
    timestamped = timestamp_counts.dropna(subset="at")
    shared_ids = _summarize_shared_ids(timestamped)
    has_single_lag = col("instants") == 2

    single_lag_counts = (
        shared_ids.filter(has_single_lag)
        .select("*", exploded_windows)
        .filter(col("span") < _window_bound_micros())
        .withColumns({"near_purchases": col("purchases"), "near_orders": col("orders")})
    )
    multi_lag_ids = shared_ids.filter(~has_single_lag).select("transaction_id")
    multi_lag_counts = _with_window_counts(
        skew_lookup_join(
            timestamped, multi_lag_ids, ["transaction_id"], "left_semi"
        ).select("*", exploded_windows)
    )
    grand_totals = timestamp_counts.agg(
        total("purchases").alias("all_purchases"), total("orders").alias("all_orders")
    ).select("*", exploded_windows)

    matched_purchases = total("purchases", col("near_orders") > 0)
    matched_orders = total("orders", col("near_purchases") > 0)
    return (
        single_lag_counts.unionByName(multi_lag_counts, allowMissingColumns=True)
        .unionByName(grand_totals, allowMissingColumns=True)
        .groupBy("window_seconds")
        .agg(
            total(col("purchases") * col("near_orders")).alias("pairs"),
            (total("all_purchases") - matched_purchases).alias("unmatched_purchases"),
            (total("all_orders") - matched_orders).alias("unmatched_orders"),
        )
    )


def _window_bound_micros() -> Column:
    return (col("window_seconds").cast("bigint") + 1) * MICROS_PER_SECOND


def _summarize_shared_ids(timestamp_counts: DataFrame) -> DataFrame:
    """For ids on both sides, return row counts, the combined timestamp count and the time span."""
    num_timestamps = count_if(col("purchases") > 0) + count_if(col("orders") > 0)
    id_stats = timestamp_counts.groupBy("transaction_id").agg(
        num_timestamps.alias("instants"),
        (F.max("at") - F.min("at")).alias("span"),
        F.sum("purchases").alias("purchases"),
        F.sum("orders").alias("orders"),
    )
    return id_stats.filter((col("purchases") > 0) & (col("orders") > 0))


def _with_window_counts(timestamp_counts: DataFrame) -> DataFrame:
    """Add counts of same-id purchases and orders within the match window of each timestamp.

    Uses a sweep line: each timestamp adds its counts at its window start and subtracts them at its
    window end, so the running sum at any point is the number of rows within the window.
    """
    sign = col("step")
    sweep_points = timestamp_counts.withColumn("step", explode(lit([1, 0, -1])))
    position = col("at") + when(sign == 1, 1 - _window_bound_micros()).when(
        sign == -1, _window_bound_micros()
    ).otherwise(0)
    sweep_window = BlockedWindow(
        ["transaction_id", "window_seconds"],
        position,
        10 * MICROS_PER_MINUTE,
        sign == 0,
    )
    return sweep_window.sums(
        sweep_points,
        near_purchases=sign * col("purchases"),
        near_orders=sign * col("orders"),
    )
