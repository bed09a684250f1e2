"""Streaming checks of purchases against shop orders that tolerate arbitrarily late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, window

from ledgerlens import rules
from ledgerlens.functions.amounts import total
from ledgerlens.functions.labels import failure_mode, is_reversed
from ledgerlens.operators.monitoring import divergence_measures, union_conversions
from ledgerlens.operators.order_feed import get_invalid_updates, get_valid_updates
from ledgerlens.streaming.runner import (
    StreamingJob,
    start_append_query,
    start_foreach_batch_query,
    make_aggregation_handler,
    create_upsert_table,
    make_upsert_handler,
)


def monitor_divergence(
    purchases: DataFrame,
    orders: DataFrame,
    out_dir: str,
    every: str | None = None,
    threshold_pct: float = rules.DIVERGENCE_THRESHOLD_PCT,
) -> StreamingJob:
    """Maintain ``divergence_windows``: purchase and order counts and an alert per sliding hour.

    State is only 96 rows per day, so no watermark is needed and late rows update their windows.
    """
    windows = (
        union_conversions(purchases, orders)
        .groupBy(window("occurred_at", "1 hour", "15 minutes"))
        .agg(*divergence_measures(threshold_pct))
        .select(
            col("window.start").alias("window_start"),
            "purchase_count",
            "order_count",
            "alert",
        )
    )
    table = create_upsert_table(
        windows, f"{out_dir}/divergence_windows", "window_start"
    )
    query = start_foreach_batch_query(
        windows, make_upsert_handler(table), out_dir, "divergence_windows", every
    )
    return StreamingJob([query], table.read)


def correct_phantoms(
    purchases: DataFrame, messages: DataFrame, out_dir: str, every: str | None = None
) -> StreamingJob:
    """Update ``verdicts`` as order messages arrive, writing invalid messages to ``quarantine``.

    Stored purchases are also read as a stream. Each is aggregated once into the ``transactions``
    table, alongside its order's latest update, so micro-batches never rescan all purchases.
    """
    updates = get_valid_updates(messages).select(
        col("order_id").alias("transaction_id"),
        struct("updated_at_utc", "update_id", "financial_status").alias("update"),
    )
    purchase_revenue = purchases.select(
        "transaction_id", col("ga4_revenue").alias("tracked_revenue")
    )
    combined = purchase_revenue.unionByName(
        updates, allowMissingColumns=True
    ).withColumn("tracked", col("update").isNull())
    merge_aggregates = {
        "tracked": bool_or("tracked"),
        "tracked_revenue": total("tracked_revenue"),
        "update": F.max("update"),
    }

    def aggregate_batch(batch_df: DataFrame, batch_id: int = 0) -> DataFrame:
        measures = [
            aggregate.alias(name) for name, aggregate in merge_aggregates.items()
        ]
        return batch_df.groupBy("transaction_id").agg(*measures)

    transactions_table = create_upsert_table(
        aggregate_batch(combined), f"{out_dir}/transactions", "transaction_id"
    )
    verdicts_table = create_upsert_table(
        _classify_transactions(aggregate_batch(combined)),
        f"{out_dir}/verdicts",
        "transaction_id",
    )
    handler = make_aggregation_handler(
        transactions_table,
        aggregate_batch,
        merge_aggregates,
        lambda df: verdicts_table.upsert(_classify_transactions(df)),
    )
    queries = [
        start_foreach_batch_query(combined, handler, out_dir, "verdicts", every),
        start_append_query(get_invalid_updates(messages), out_dir, "quarantine", every),
    ]
    return StreamingJob(queries, verdicts_table.read)


def _classify_transactions(transactions: DataFrame) -> DataFrame:
    tracked = transactions.filter("tracked").select(
        "transaction_id",
        "tracked_revenue",
        "update.financial_status",
        "update.updated_at_utc",
    )
    mode = failure_mode(lit(True), col("updated_at_utc").isNotNull(), is_reversed())
    return tracked.withColumn("mode", mode)
