"""Reconcile row counts and revenue between tracked purchases and the order ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)

from ledgerlens import rules
from ledgerlens.functions.amounts import (
    MONEY_TYPE,
    sum_money,
    null_to_zero,
    rounded_percent,
    total,
)
from ledgerlens.functions.labels import is_reversed
from ledgerlens.functions.times import utc_date
from ledgerlens.operators.totals import (
    as_totals,
    aggregate_by_transaction,
    compute_reconciled_totals,
)


def summarize_integrity(classified: DataFrame) -> DataFrame:
    """Return the row count and percentage of each status present. Accepts classified rows or totals."""
    status_counts = [
        struct(
            lit(status).alias("integrity_status"),
            total("row_count", col("mode") == mode).alias("row_count"),
        )
        for mode, status in rules.INTEGRITY_STATUS.items()
    ]
    summary = as_totals(classified).agg(
        array(*status_counts).alias("statuses"), total("row_count").alias("all_rows")
    )
    share_pct = rounded_percent(col("row_count"), col("all_rows"), 1)
    return (
        summary.select(inline("statuses"), "all_rows")
        .filter(col("row_count") > 0)
        .select("integrity_status", "row_count", share_pct.alias("share_pct"))
    )


def check_order_count_balance(purchases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Check that the input order count equals the sum of matched, reversed and untracked rows.

    A negative ``residual`` is the number of rows added by duplicate purchases.
    """
    purchase_rows = col("purchase_rows")
    order_rows = col("order_rows")
    counts = aggregate_by_transaction(purchases, ledger).agg(
        total(order_rows).alias("records_in"),
        total(purchase_rows * (order_rows - col("reversed_rows"))).alias("records_out"),
        total(purchase_rows * col("reversed_rows")).alias("records_accumulated"),
        total(order_rows, purchase_rows == 0).alias("records_lost"),
    )
    accounted_rows = (
        col("records_out") + col("records_accumulated") + col("records_lost")
    )
    residual = col("records_in") - accounted_rows
    return counts.withColumns({"residual": residual, "balanced": residual == 0})


def compute_revenue_balance(classified: DataFrame) -> DataFrame:
    """Compare tracked and ledger revenue per session source and medium, with a grand total.

    Misattribution leaves the grand total balanced and only shows per channel. Accepts classified
    rows, or totals grouped by ``session_source`` and ``session_medium``.
    """
    channel_keys = ["session_source", "session_medium"]
    # Grouping sets produce no grand total for empty input, so add a zero-count placeholder row.
    placeholder_row = classified.sparkSession.range(0, 1, 1, 1).select(
        lit(0).alias("row_count")
    )
    totals = (
        as_totals(classified)
        .unionByName(placeholder_row, allowMissingColumns=True)
        .groupingSets([channel_keys, []], *channel_keys)
        .agg(
            (grouping_id() > 0).alias("is_total"),
            total("row_count").alias("row_count"),
            total("tracked_revenue").alias("tracked_revenue"),
            sum_money("ledger_revenue").alias("ledger_revenue"),
        )
    )
    delta = (col("ledger_revenue") - col("tracked_revenue")).cast(MONEY_TYPE)
    return totals.filter(col("is_total") | (col("row_count") > 0)).select(
        "is_total",
        *channel_keys,
        "row_count",
        "tracked_revenue",
        "ledger_revenue",
        delta.alias("revenue_delta"),
    )


def build_revenue_bridge(purchases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build a bridge from tracked revenue to net ledger revenue, with one adjustment per cause."""
    purchase_event = struct(
        "event_timestamp_utc", null_to_zero("ga4_revenue").alias("revenue")
    )
    transaction_totals = aggregate_by_transaction(
        purchases,
        ledger,
        keep_unkeyed=True,
        tracked=total(col("ga4_revenue").cast(MONEY_TYPE)),
        first=null_to_zero(F.min(when(col("is_purchase"), purchase_event))["revenue"]),
        net=total("total_price", ~is_reversed()),
    )
    tracked_revenue = col("tracked")
    first_revenue = col("first")
    net_revenue = col("net")
    has_id = col("transaction_id").isNotNull()
    has_purchase = col("purchase_rows") > 0
    has_order = col("order_rows") > 0
    has_unreversed_order = col("order_rows") > col("reversed_rows")
    steps = {
        "tracked": sum_money(tracked_revenue),
        "duplicates": sum_money(first_revenue - tracked_revenue),
        "ghosts": sum_money(-first_revenue, ~has_order),
        "reversed": sum_money(-first_revenue, has_order & ~has_unreversed_order),
        "amounts": sum_money(
            net_revenue - first_revenue, has_purchase & has_unreversed_order
        ),
        "suppressed": sum_money(net_revenue, has_id & ~has_purchase),
        "unkeyed": sum_money(net_revenue, ~has_id),
        "ledger_net": sum_money(net_revenue),
    }
    step_totals = transaction_totals.agg(
        *[amount.alias(step) for step, amount in steps.items()]
    )
    return step_totals.unpivot([], list(steps), "step", "amount")


def summarize_ledger(ledger: DataFrame) -> DataFrame:
    """Return a one-row summary of the ledger. Both percentages are relative to its total row count."""
    order_count = count("*")
    unmatched_count = count_if(~col("has_ga4_match"))
    reversed_count = count_if(is_reversed(("voided", "refunded")))
    return ledger.agg(
        order_count.alias("total_orders"),
        count_if("has_ga4_match").alias("matched_orders"),
        unmatched_count.alias("unmatched_orders"),
        reversed_count.alias("voided_or_refunded"),
        count_if(col("financial_status") == "paid").alias("paid_orders"),
        count_if(col("total_price").isNull()).alias("null_price_orders"),
        rounded_percent(unmatched_count, order_count, 1).alias("unmatched_pct"),
        rounded_percent(reversed_count, order_count, 1).alias("reversed_pct"),
    )


def build_dashboard_rollup(purchases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build a cube of row counts, distinct ids and revenue by day, source and mode.

    Rows use the order date, falling back to the purchase date. The two cases are aggregated
    separately so that a placeholder id never produces a cross product of order and purchase dates.
    ``purchases`` should already be materialized.
    """
    source_dimension = {"utm_source": col("utm_source")}
    has_order_date = col("created_at_utc").isNotNull()
    by_order_date = compute_reconciled_totals(
        purchases, ledger, source_dimension, {"day": utc_date("created_at_utc")}
    )
    by_event_date = compute_reconciled_totals(
        purchases,
        ledger,
        {**source_dimension, "day": utc_date("event_timestamp_utc")},
        {"dated": has_order_date},
    )
    totals = by_order_date.dropna(subset="day").unionByName(
        by_event_date.filter(~col("dated").eqNullSafe(True)).drop("dated")
    )
    # Most ids have one row of totals and cannot be double-counted. Only repeated ids are carried
    # through the cube, which avoids shuffling every id eight times.
    is_unique_id = count("*").over(Window.partitionBy("transaction_id")) == 1
    cube_input = totals.withColumns(
        {
            "source": coalesce("utm_source", lit(rules.DEFAULT_CHANNEL["source"])),
            "lone_id": is_unique_id & col("transaction_id").isNotNull(),
            "shared_id": when(~is_unique_id, col("transaction_id")),
        }
    )
    dimensions = ["day", "source", "mode"]
    grouping_flags = {f"by_{name}": grouping(name) == 0 for name in dimensions}
    measures = {
        "row_count": total("row_count"),
        "transactions": count_if("lone_id") + count_distinct("shared_id"),
        "tracked_revenue": total("tracked_revenue"),
        "ledger_revenue": sum_money("ledger_revenue"),
    }
    columns = [
        column.alias(name) for name, column in {**grouping_flags, **measures}.items()
    ]
    return (
        cube_input.cube(*dimensions)
        .agg(*columns)
        .select(*grouping_flags, *dimensions, *measures)
    )
