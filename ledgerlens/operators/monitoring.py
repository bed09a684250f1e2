"""Data quality gates that withhold unreliable metrics, and reports on failure rate trends."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from ledgerlens import rules
from ledgerlens.functions.amounts import sum_money, percent, rounded_percent, total
from ledgerlens.functions.labels import counts_diverge
from ledgerlens.functions.times import utc_date
from ledgerlens.operators.totals import compute_reconciled_totals


def union_conversions(purchases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Union all purchases with the orders that have an id, using a common ``occurred_at``."""
    purchase_df = purchases.select(
        col("event_timestamp_utc").alias("occurred_at"),
        lit(True).alias("is_purchase"),
        "ga4_revenue",
    )
    order_df = ledger.filter(col("order_id").isNotNull()).select(
        col("created_at_utc").alias("occurred_at"), lit(False).alias("is_purchase")
    )
    return purchase_df.unionByName(order_df, allowMissingColumns=True)


def divergence_measures(threshold_pct: float) -> list[Column]:
    """Return the purchase count, order count and alert aggregates for :func:`union_conversions`."""
    purchase_count = count_if("is_purchase")
    order_count = count_if(~col("is_purchase"))
    return [
        purchase_count.alias("purchase_count"),
        order_count.alias("order_count"),
        counts_diverge(purchase_count, order_count, threshold_pct).alias("alert"),
    ]


def evaluate_divergence_gate(
    purchases: DataFrame,
    ledger: DataFrame,
    threshold_pct: float = rules.DIVERGENCE_THRESHOLD_PCT,
) -> DataFrame:
    """Return one row indicating whether the overall counts agree closely enough to publish."""
    counts = union_conversions(purchases, ledger).agg(
        *divergence_measures(threshold_pct)
    )
    return counts.select(
        "purchase_count",
        "order_count",
        rounded_percent(_abs_count_diff(), col("order_count"), 2).alias(
            "divergence_pct"
        ),
        "alert",
        (~col("alert")).alias("publishable"),
    )


def evaluate_daily_gate(
    purchases: DataFrame,
    ledger: DataFrame,
    threshold_pct: float = rules.DIVERGENCE_THRESHOLD_PCT,
) -> DataFrame:
    """Evaluate the divergence gate per UTC day. Published metrics are null on alert days."""
    daily_totals = (
        union_conversions(purchases, ledger)
        .groupBy(utc_date("occurred_at").alias("day"))
        .agg(*divergence_measures(threshold_pct), total("ga4_revenue").alias("revenue"))
    )
    passed = ~col("alert")
    return daily_totals.select(
        "day",
        "purchase_count",
        "order_count",
        percent(_abs_count_diff(), col("order_count")).alias("divergence_pct"),
        "alert",
        when(passed, col("purchase_count")).alias("published_conversions"),
        when(passed, col("revenue")).alias("published_revenue"),
    )


def compute_leak_drift(
    purchases: DataFrame, ledger: DataFrame, cutover: datetime = rules.CUTOVER
) -> DataFrame:
    """Compute each failure mode's share of reconciled rows before and after a cutover.

    Rows are assigned to a period by order timestamp, falling back to the purchase timestamp.
    """
    totals = compute_reconciled_totals(
        purchases,
        ledger,
        {"tracked_after": col("event_timestamp_utc") >= cutover},
        {"ordered_after": col("created_at_utc") >= cutover},
    )
    is_after = coalesce("ordered_after", "tracked_after")

    def drift_metrics(mode: str) -> Column:
        failures = when(col("mode") == mode, col("row_count"))
        failures_before = total(failures, ~is_after)
        failures_after = total(failures, is_after)
        return struct(
            lit(mode).alias("mode"),
            failures_before.alias("failures_before"),
            failures_after.alias("failures_after"),
            percent(failures_before, total("row_count", ~is_after)).alias(
                "rate_before_pct"
            ),
            percent(failures_after, total("row_count", is_after)).alias(
                "rate_after_pct"
            ),
        )

    modes = array(
        drift_metrics(rules.SUPPRESSED),
        drift_metrics(rules.PHANTOM),
        drift_metrics(rules.GHOST),
    )
    rates = totals.agg(modes.alias("modes")).select(inline("modes"))
    return rates.withColumn(
        "change_points", col("rate_after_pct") - col("rate_before_pct")
    )


def build_leak_control_chart(
    purchases: DataFrame, ledger: DataFrame, baseline_days: int = 7, sigmas: float = 3.0
) -> DataFrame:
    """Build a p-chart of the daily untracked order rate against a trailing baseline."""
    dated_orders = ledger.filter(col("created_at_utc").isNotNull())
    daily_totals = _aggregate_suppression(
        purchases, dated_orders, day=utc_date("created_at_utc")
    )
    # Each day contributes to its own rate (age 0) and to the baseline of the following days.
    exploded = daily_totals.withColumn(
        "age", explode(sequence(lit(0), lit(baseline_days)))
    )
    is_current_day = col("age") == 0
    daily_rates = exploded.groupBy(date_add("day", "age").alias("day")).agg(
        total("order_count", is_current_day).alias("order_count"),
        total("suppressed", is_current_day).alias("suppressed"),
        try_divide(
            total("suppressed", is_current_day), total("order_count", is_current_day)
        ).alias("rate"),
        try_divide(
            total("suppressed", ~is_current_day), total("order_count", ~is_current_day)
        ).alias("baseline"),
    )
    baseline = col("baseline")
    sigma = sqrt(baseline * (1 - baseline) / col("order_count"))
    signal = (
        when(col("rate") - baseline > sigmas * sigma, "high")
        .when(baseline - col("rate") > sigmas * sigma, "low")
        .when(baseline.isNotNull(), "ok")
    )
    return daily_rates.filter(col("order_count") > 0).withColumns(
        {"sigma": sigma, "signal": signal}
    )


def compute_suppression_by_browser(
    purchases: DataFrame, ledger: DataFrame, cutover: datetime = rules.CUTOVER
) -> DataFrame:
    """Aggregate untracked orders by browser and operating system, before and after a cutover."""
    is_before = col("created_at_utc") < cutover
    totals = _aggregate_suppression(
        purchases,
        ledger,
        browser=col("browser"),
        operating_system=col("operating_system"),
        period=when(is_before, "before").when(~is_before, "after").otherwise("undated"),
    )
    return totals.withColumn(
        "suppressed_pct", percent(col("suppressed"), col("order_count"))
    )


def _abs_count_diff() -> Column:
    return F.abs(col("purchase_count") - col("order_count"))


def _aggregate_suppression(
    purchases: DataFrame, ledger: DataFrame, **group_cols: Column
) -> DataFrame:
    """Count total and untracked orders per group, pre-aggregating both join sides by id."""
    orders = (
        ledger.filter(col("order_id").isNotNull())
        .groupBy(
            "order_id", *[column.alias(name) for name, column in group_cols.items()]
        )
        .agg(count("*").alias("orders"), F.sum("total_price").alias("price"))
    )
    tracked_ids = purchases.select("transaction_id").distinct()
    is_untracked = col("transaction_id").isNull()
    return (
        orders.join(tracked_ids, col("order_id") == col("transaction_id"), "left")
        .groupBy(*group_cols)
        .agg(
            total("orders").alias("order_count"),
            total("orders", is_untracked).alias("suppressed"),
            sum_money("price", is_untracked).alias("suppressed_revenue"),
        )
    )
