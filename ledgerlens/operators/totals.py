"""Reconcile using aggregates instead of row-level joins.

Each side is pre-aggregated per id on the map side, so a placeholder id with millions of rows on
both sides reduces to a few rows. Its pair count is computed as m * n, avoiding join fan-out.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from ledgerlens.functions.amounts import MONEY_TYPE, sum_money, null_to_zero, total
from ledgerlens.functions.labels import (
    failure_mode,
    is_reversed,
    status_to_failure_mode,
)


def aggregate_by_transaction(
    purchases: DataFrame,
    ledger: DataFrame,
    *,
    keep_unkeyed: bool = False,
    **measures: Column
) -> DataFrame:
    """Aggregate both sides to one row per id, in a single shuffle and without a join.

    The result has ``purchase_rows``, ``order_rows``, ``reversed_rows``, ``mode`` and the given
    ``measures``. Measures can reference either side's columns, which are null on the other side's
    rows. With ``keep_unkeyed``, orders with a null id are grouped into one additional row.
    """
    orders = ledger.withColumnRenamed("order_id", "transaction_id")
    if not keep_unkeyed:
        orders = orders.filter(col("transaction_id").isNotNull())
    combined = purchases.withColumn("is_purchase", lit(True)).unionByName(
        orders.withColumn("is_purchase", lit(False)), allowMissingColumns=True
    )
    totals = combined.groupBy("transaction_id").agg(
        count_if("is_purchase").alias("purchase_rows"),
        count_if(~col("is_purchase")).alias("order_rows"),
        count_if(is_reversed()).alias("reversed_rows"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return totals.withColumn("mode", transaction_mode())


def transaction_mode() -> Column:
    """Return the failure mode of an :func:`aggregate_by_transaction` row.

    A matched id with any reversed order is classified as phantom.
    """
    return failure_mode(
        col("purchase_rows") > 0, col("order_rows") > 0, col("reversed_rows") > 0
    )


def revenue_measures() -> dict[str, Column]:
    """Return each side's revenue aggregate for :func:`aggregate_by_transaction`."""
    return {
        "tracked_revenue": total("ga4_revenue"),
        "ledger_revenue": sum_money("total_price"),
    }


def compute_reconciled_totals(
    purchases: DataFrame,
    ledger: DataFrame,
    purchase_groups: Mapping[str, Column] | None = None,
    order_groups: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute totals of the rows ``reconcile`` would return, by id, mode and the given groups.

    The measures are ``row_count``, ``priced_rows`` (non-null tracked revenue), ``tracked_revenue``
    and ``ledger_revenue``. A side's grouping columns are null where that side is missing.
    """
    purchase_groups = purchase_groups or {}
    order_groups = order_groups or {}
    purchase_totals = purchases.groupBy(
        "transaction_id", *_alias_columns(purchase_groups)
    ).agg(
        count("*").alias("purchase_rows"),
        count("ga4_revenue").alias("priced_rows"),
        F.sum("ga4_revenue").alias("revenue"),
    )
    order_totals = _aggregate_orders(ledger, order_groups)
    joined = purchase_totals.join(
        order_totals, col("transaction_id") == col("order_id"), "full"
    )
    purchase_rows = coalesce("purchase_rows", lit(1))
    order_rows = coalesce("order_rows", lit(1))
    mode = failure_mode(
        col("transaction_id").isNotNull(), col("order_id").isNotNull(), col("reversed")
    )
    return joined.select(
        coalesce("transaction_id", "order_id").alias("transaction_id"),
        mode.alias("mode"),
        *purchase_groups,
        *order_groups,
        (purchase_rows * order_rows).alias("row_count"),
        (null_to_zero("priced_rows") * order_rows).alias("priced_rows"),
        (null_to_zero("revenue") * order_rows).alias("tracked_revenue"),
        (null_to_zero("price") * purchase_rows)
        .cast(MONEY_TYPE)
        .alias("ledger_revenue"),
    )


def as_totals(df: DataFrame) -> DataFrame:
    """Add the measures of :func:`compute_reconciled_totals` to classified rows.

    Input that already holds totals is returned unchanged.
    """
    if "row_count" in df.columns:
        return df
    return df.withColumns(
        {
            "transaction_id": coalesce("ga4_transaction_id", "shopify_order_id"),
            "mode": status_to_failure_mode(col("integrity_status")),
            "row_count": lit(1).cast("bigint"),
            "priced_rows": col("ga4_revenue").isNotNull().cast("bigint"),
            "tracked_revenue": null_to_zero("ga4_revenue"),
            "ledger_revenue": null_to_zero("shopify_revenue").cast(MONEY_TYPE),
        }
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _aggregate_orders(ledger: DataFrame, groups: Mapping[str, Column]) -> DataFrame:
    """Aggregate orders by id, ``groups`` and ``reversed``.

    The split by status comes after the shuffle, so that the join can reuse the partitioning by id.
    """
    status_totals = [
        struct(
            lit(reversed_flag).alias("reversed"),
            count_if(is_reversed() == reversed_flag).alias("order_rows"),
            total("total_price", is_reversed() == reversed_flag).alias("price"),
        )
        for reversed_flag in (False, True)
    ]
    totals = ledger.groupBy("order_id", *_alias_columns(groups)).agg(
        array(*status_totals).alias("halves")
    )
    return totals.select("order_id", *groups, inline("halves")).filter(
        col("order_rows") > 0
    )
