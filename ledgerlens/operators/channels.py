"""Reconcile each marketing channel's reported revenue against the order ledger."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    struct,
    when,
)

from ledgerlens import rules
from ledgerlens.functions.amounts import (
    CENT,
    sum_money,
    percent,
    rounded_percent,
    total,
)
from ledgerlens.functions.labels import channel_columns, is_reversed
from ledgerlens.functions.ordering import first_by
from ledgerlens.functions.text import normalize_id
from ledgerlens.functions.times import utc_date
from ledgerlens.operators.ordered import number_rows
from ledgerlens.operators.skew import skew_lookup_join, get_rows_per_slice
from ledgerlens.operators.totals import (
    as_totals,
    aggregate_by_transaction,
    compute_reconciled_totals,
)
from ledgerlens.sources.scratch import stash


def with_default_channel(df: DataFrame) -> DataFrame:
    """Add ``source``, ``medium`` and ``campaign`` from campaign tags, with defaults for nulls."""
    return df.select("*", *channel_columns())


def channel_health(classified: DataFrame) -> DataFrame:
    """Compute reported conversions, true conversions and phantom revenue per channel.

    Accepts classified rows, or reconciled totals grouped by the campaign tags. Only channels with
    positive reported revenue are returned.
    """
    health = (
        _exclude_suppressed(classified)
        .groupBy(*channel_columns())
        .agg(*_health_measures())
    )
    return health.filter(col("ga4_reported_revenue") > 0)


def compute_phantom_exposure(classified: DataFrame) -> DataFrame:
    """Aggregate the :func:`channel_health` measures across all channels into a single row."""
    return _exclude_suppressed(classified).agg(*_health_measures())


def rank_channels(health: DataFrame) -> DataFrame:
    """Sort channels by phantom revenue in descending order and add ``leak_rank``.

    Reports that fit in one slice are ranked on the driver. Larger ones use distributed numbering.
    """
    spark = health.sparkSession
    sort_cols = [desc("phantom_revenue_leak"), *rules.CHANNEL]
    top_channels = (
        health.orderBy(*sort_cols).limit(get_rows_per_slice(spark) + 1).toArrow()
    )
    if len(top_channels) > get_rows_per_slice(spark):
        return number_rows(health, sort_cols, "leak_rank")[0]
    ranks = pa.array(range(1, len(top_channels) + 1), pa.int64())
    return spark.createDataFrame(top_channels.append_column("leak_rank", ranks))


def compute_deduplicated_channel_health(
    purchases: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute channel revenue by reconciliation outcome, keeping the earliest purchase per id."""
    sort_cols = ["event_timestamp_utc", "ga4_revenue", *rules.CAMPAIGN_TAGS]
    totals = aggregate_by_transaction(
        purchases, ledger, kept=first_by(sort_cols, col("is_purchase"))
    )
    deduplicated = totals.filter(col("purchase_rows") > 0).select("mode", "kept.*")
    return deduplicated.groupBy(*channel_columns()).agg(
        count("*").alias("transactions"),
        total("ga4_revenue").alias("tracked_revenue"),
        total("ga4_revenue", col("mode") == rules.VERIFIED).alias("verified_revenue"),
        total("ga4_revenue", col("mode") == rules.PHANTOM).alias("phantom_revenue"),
        total("ga4_revenue", col("mode") == rules.GHOST).alias("ghost_revenue"),
    )


def compute_channel_roas(
    purchases: DataFrame, ledger: DataFrame, ad_spend: DataFrame
) -> DataFrame:
    """Compute return on ad spend per channel, both as reported and excluding reversed orders."""
    channel_revenue = _aggregate_channel_transactions(purchases, ledger)
    channel_spend = ad_spend.select(*channel_columns(), "spend")
    channels = (
        channel_revenue.unionByName(channel_spend, allowMissingColumns=True)
        .groupBy(*rules.CHANNEL)
        .agg(
            sum_money("spend").alias("spend"),
            total("revenue").alias("reported_revenue"),
            total("revenue", col("phantom")).alias("phantom_revenue"),
        )
    )

    def roas(revenue: Column) -> Column:
        return when(col("spend") > 0, revenue / col("spend").cast("double"))

    return channels.withColumns(
        {
            "reported_roas": roas(col("reported_revenue")),
            "true_roas": roas(col("reported_revenue") - col("phantom_revenue")),
        }
    )


def estimate_suppression_adjusted_revenue(
    purchases: DataFrame, ledger: DataFrame, cutover: datetime = rules.CUTOVER
) -> DataFrame:
    """Compute each channel's net revenue and estimate its share of untracked revenue.

    Blocking varies by browser and changed at the cutover, so untracked revenue is allocated in
    proportion to tracked orders within each browser and period. Segments with no tracked orders
    fall back to the overall distribution, then to the default channel. Allocations sum to the
    total to the cent. Ids are normalized before matching, and placeholder ids are excluded.
    """

    def clean_join_key(df: DataFrame, key: str) -> DataFrame:
        filtered = df.filter(~col(key).isin(*rules.PLACEHOLDER_IDS))
        return filtered.withColumn(key, normalize_id(col(key))).filter(col(key) != "")

    totals = aggregate_by_transaction(
        clean_join_key(purchases, "transaction_id"),
        clean_join_key(ledger, "order_id"),
        kept=first_by(
            ["event_timestamp_utc", *rules.CAMPAIGN_TAGS], col("is_purchase")
        ),
        browser=F.min("browser"),
        after_cutover=F.min("created_at_utc") >= cutover,
        net=total("total_price"),
    )
    is_tracked = col("purchase_rows") > 0
    segment_totals = (
        totals.filter((col("order_rows") > 0) & (col("reversed_rows") == 0))
        .select("browser", "after_cutover", "purchase_rows", "net", "kept.*")
        .groupBy("browser", "after_cutover", *channel_columns())
        .agg(
            count_if(is_tracked).alias("orders"),
            total("net", is_tracked).alias("seen"),
            total("net", ~is_tracked).alias("unseen"),
        )
    )
    return (
        _allocate_pool_revenue(_build_allocation_pools(segment_totals))
        .groupBy(*rules.CHANNEL)
        .agg(
            total("orders", col("pool").isNull()).alias("tracked_orders"),
            sum_money("seen", col("pool").isNull()).alias("ledger_revenue"),
            sum_money(col("cents") * lit(CENT)).alias("estimated_untracked_revenue"),
        )
    )


def _build_allocation_pools(segment_totals: DataFrame) -> DataFrame:
    """Aggregate channels into one ``pool`` per browser and period, plus an overall pool (null).

    Untracked revenue stays in its segment's pool if the segment has tracked orders. Otherwise it
    goes to the overall pool.
    """
    segment_key = struct("browser", "after_cutover")
    is_blocked = (
        F.sum("orders").over(Window.partitionBy("browser", "after_cutover")) == 0
    )
    return (
        segment_totals.withColumn("blocked", is_blocked)
        .withColumn("pool", explode(array(segment_key, lit(None))))
        .groupBy("pool", *rules.CHANNEL)
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("seen").alias("seen"),
            total("unseen", col("blocked") == col("pool").isNull()).alias("unseen"),
        )
    )


def _allocate_pool_revenue(pools: DataFrame) -> DataFrame:
    """Add ``cents``, each channel's share of its pool's untracked revenue.

    Rounding is applied to the running total so that the shares sum exactly to the pool total.
    """
    pool_window = Window.partitionBy("pool")
    no_tracked_orders = col("pool").isNull() & (F.sum("orders").over(pool_window) == 0)
    weight = when(no_tracked_orders, 1).otherwise(col("orders"))
    weighted = pools.withColumn("weight", weight).withColumns(
        {
            "pool_cents": (F.sum("unseen").over(pool_window) * 100).cast(
                "decimal(24,0)"
            ),
            "pool_weight": F.sum("weight").over(pool_window),
            "so_far": F.sum("weight").over(pool_window.orderBy(*rules.CHANNEL)),
        }
    )

    def prorate(cumulative_weight: Column) -> Column:
        return call_function(
            "div", col("pool_cents") * cumulative_weight, col("pool_weight")
        )

    cents = prorate(col("so_far")) - prorate(col("so_far") - col("weight"))
    return weighted.filter(col("weight") > 0).withColumn("cents", cents)


def build_gated_channel_report(
    purchases: DataFrame, ledger: DataFrame, failing_days: DataFrame
) -> DataFrame:
    """Compute the :func:`channel_health` measures, excluding purchases on ``failing_days``.

    Returns one row per channel and a grand total flagged by ``is_total``. Each row counts its
    withheld purchases and has null measures if all were withheld. ``purchases`` and
    ``failing_days`` should already be materialized.
    """
    withheld_days = failing_days.select("day", lit(True).alias("withheld"))
    with_day = purchases.withColumn("day", utc_date("event_timestamp_utc"))
    flagged = skew_lookup_join(
        with_day, withheld_days, ["day"], fact_count=withheld_days.count()
    )
    tags = {name: col(name) for name in rules.CAMPAIGN_TAGS}
    passing_totals = compute_reconciled_totals(
        flagged.filter(col("withheld").isNull()), ledger, tags
    )
    combined = _exclude_suppressed(
        passing_totals.dropna(subset="transaction_id")
    ).unionByName(
        flagged.filter("withheld").select(*tags, "withheld"), allowMissingColumns=True
    )
    aggs = {
        "withheld_purchases": count("withheld"),
        **{
            name: when(count("mode") > 0, expr) for name, expr in _health_sums().items()
        },
    }
    by_channel = stash(
        combined.groupBy(*channel_columns()).agg(
            *[aggs[name].alias(name) for name in aggs]
        )
    )
    grand_total = by_channel.agg(*[F.sum(name).alias(name) for name in aggs])
    report = by_channel.unionByName(grand_total, allowMissingColumns=True)
    error_pct = percent(col("phantom_revenue_leak"), col("ga4_reported_revenue"))
    return report.fillna({"withheld_purchases": 0}).select(
        col("source").isNull().alias("is_total"),
        "*",
        error_pct.alias("over_attribution_error_pct"),
    )


def restate_channel_leak(
    purchases: DataFrame, ledger: DataFrame, latest_updates: DataFrame
) -> DataFrame:
    """Compare phantom revenue per channel before and after applying the latest order updates."""
    latest_status = latest_updates.select(
        col("order_id").alias("transaction_id"), is_reversed().alias("reversed_now")
    )
    was_phantom = col("phantom")
    is_phantom = coalesce("reversed_now", was_phantom)
    return (
        _aggregate_channel_transactions(purchases, ledger)
        .join(latest_status, "transaction_id", "left")
        .groupBy(*rules.CHANNEL)
        .agg(
            total("revenue", was_phantom).alias("leak_before"),
            total("revenue", is_phantom).alias("leak_after"),
            total("purchase_rows", is_phantom & ~was_phantom).alias("newly_reversed"),
            total("purchase_rows", was_phantom & ~is_phantom).alias("reinstated"),
        )
    )


def _exclude_suppressed(classified: DataFrame) -> DataFrame:
    """Return totals without suppressed orders, which were never tracked and have no channel."""
    return as_totals(classified).filter(col("mode") != rules.SUPPRESSED)


def _health_sums() -> dict[str, Column]:
    return {
        "ga4_reported_conversions": total("priced_rows"),
        "ga4_reported_revenue": total("tracked_revenue"),
        "true_conversions": total("row_count", col("mode") == rules.VERIFIED),
        "phantom_revenue_leak": total("tracked_revenue", col("mode") == rules.PHANTOM),
    }


def _health_measures() -> list[Column]:
    aggs = _health_sums()
    error_pct = rounded_percent(
        aggs["phantom_revenue_leak"], aggs["ga4_reported_revenue"], 2
    )
    return [
        *(aggs[name].alias(name) for name in aggs),
        error_pct.alias("over_attribution_error_pct"),
    ]


def _aggregate_channel_transactions(
    purchases: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Aggregate purchases by id and channel, flagging ids with a reversed order as ``phantom``."""
    totals = purchases.groupBy("transaction_id", *channel_columns()).agg(
        count("*").alias("purchase_rows"), F.sum("ga4_revenue").alias("revenue")
    )
    reversed_ids = (
        ledger.filter(is_reversed())
        .select(col("order_id").alias("transaction_id"), lit(True).alias("phantom"))
        .distinct()
    )
    return totals.join(reversed_ids, "transaction_id", "left").fillna(
        {"phantom": False}
    )
