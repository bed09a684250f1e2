"""Continuously reconcile purchases with orders within the match window.

A watermarked stream-stream join would drop late rows, so pending rows are kept in an arrival log
instead. Matched pairs are final and are appended. Unmatched rows are reported immediately, in a
daily partition that is overwritten whenever pending rows are added or matched.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, format_string, inline, lit, struct, when

from ledgerlens import rules
from ledgerlens.functions.times import window_bound_micros
from ledgerlens.operators.reconcile import classify_integrity, reconcile_within
from ledgerlens.operators.skew import skew_lookup_join
from ledgerlens.sources.scratch import stash
from ledgerlens.sources.sinks import (
    materialize,
    create_empty_df,
    read_with_matching_schema,
    overwrite_partitions,
)
from ledgerlens.streaming.arrivals import MicroBatchLog
from ledgerlens.streaming.runner import StreamingJob, start_foreach_batch_query

OUTCOME_COLUMNS = {
    "ga4_transaction_id": "string",
    "shopify_order_id": "string",
    "ga4_event_timestamp_utc": "timestamp",
    "shopify_timestamp": "timestamp",
    "ga4_revenue": "bigint",
    "shopify_revenue": "decimal(18,2)",
    "revenue_delta": "decimal(38,2)",
    "integrity_status": "string",
}

_PURCHASE_COLUMNS = ("ga4_transaction_id", "ga4_event_timestamp_utc")
_ORDER_COLUMNS = ("shopify_order_id", "shopify_timestamp")


def reconcile_stream(
    purchases: DataFrame,
    orders: DataFrame,
    out_dir: str,
    every: str | None = None,
    window_seconds: int = rules.MATCH_WINDOW_SECONDS,
) -> StreamingJob:
    """Maintain the ``outcomes`` Parquet table so it matches a batch run over all data received."""
    arrival_log = MicroBatchLog(f"{out_dir}/arrivals", "at")
    pending_log = MicroBatchLog(f"{out_dir}/waits", "at")
    path = f"{out_dir}/outcomes"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows = stash(batch_df)
        candidates = new_rows.withColumn("is_new", lit(True))
        if batch_id > 0:
            history = arrival_log.earlier_near(
                new_rows, batch_id, window_bound_micros(window_seconds)
            )
            prior_rows = stash(
                skew_lookup_join(
                    history, new_rows.select("id").distinct(), ["id"], "left_semi"
                )
            )
            candidates = candidates.unionByName(
                prior_rows.withColumn("is_new", lit(False))
            )
        outcomes = stash(_compute_batch_outcomes(candidates, window_seconds))
        pending_log.append(changes := _compute_pending_changes(outcomes), batch_id)
        _overwrite_pending_partitions(*pending_log.whole_days(changes), path)
        final_outcomes = outcomes.filter(~_is_pending_match()).select(*OUTCOME_COLUMNS)
        materialize(final_outcomes, f"{path}/part=batch-{batch_id}")
        arrival_log.append(new_rows.dropna(subset="id"), batch_id)

    query = start_foreach_batch_query(
        _union_purchases_and_orders(purchases, orders),
        process_batch,
        out_dir,
        "outcomes",
        every,
    )
    return StreamingJob([query], lambda: read_outcomes(purchases.sparkSession, out_dir))


def read_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read ``outcomes`` without its partition column. It is empty before the first batch."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in OUTCOME_COLUMNS.items()
    )
    return read_with_matching_schema(
        create_empty_df(spark, schema), f"{out_dir}/outcomes"
    )


def _union_purchases_and_orders(purchases: DataFrame, orders: DataFrame) -> DataFrame:
    purchase_rows = purchases.select(
        lit(False).alias("is_order"),
        col("transaction_id").alias("id"),
        col("event_timestamp_utc").alias("at"),
        "ga4_revenue",
    )
    order_rows = orders.select(
        lit(True).alias("is_order"),
        col("order_id").alias("id"),
        col("created_at_utc").alias("at"),
        "total_price",
        "financial_status",
    )
    return purchase_rows.unionByName(order_rows, allowMissingColumns=True)


def _compute_batch_outcomes(candidates: DataFrame, window_seconds: int) -> DataFrame:
    """Return the classified outcomes that involve at least one row from the current batch."""
    is_new = col("is_new")
    purchases = candidates.filter(~col("is_order")).select(
        col("id").alias("transaction_id"),
        col("at").alias("event_timestamp_utc"),
        "ga4_revenue",
        is_new.alias("new_purchase"),
    )
    orders = candidates.filter("is_order").select(
        col("id").alias("order_id"),
        col("at").alias("created_at_utc"),
        "total_price",
        "financial_status",
        is_new.alias("new_order"),
    )
    reconciled = reconcile_within(
        purchases, orders, window_seconds, carry=["new_purchase", "new_order"]
    )
    resolves_pending = col("new_purchase") != col("new_order")
    return (
        classify_integrity(reconciled)
        .filter(col("new_purchase") | col("new_order"))
        .select(*OUTCOME_COLUMNS, resolves_pending.alias("ends_a_wait"))
    )


def _side_key(is_order: bool) -> Column:
    """Build the match key (side, ID, timestamp) for the purchase or order side of an outcome."""
    id_column, time_column = _ORDER_COLUMNS if is_order else _PURCHASE_COLUMNS
    return struct(
        lit(is_order).alias("is_order"),
        col(id_column).alias("id"),
        col(time_column).alias("at"),
    )


def _unmatched_side_key() -> Column:
    return when(col("ga4_transaction_id").isNotNull(), _side_key(False)).otherwise(
        _side_key(True)
    )


def _is_pending_match() -> Column:
    has_complete_key = (
        _unmatched_side_key()["id"].isNotNull()
        & _unmatched_side_key()["at"].isNotNull()
    )
    return col("ends_a_wait").isNull() & has_complete_key


def _compute_pending_changes(outcomes: DataFrame) -> DataFrame:
    """Return newly pending rows, plus tombstones flagged ``ended`` for keys that have matched."""
    key_columns = inline(array(_unmatched_side_key()))
    pending = outcomes.filter(_is_pending_match()).select(*OUTCOME_COLUMNS, key_columns)
    resolved_keys = outcomes.filter("ends_a_wait").select(
        inline(array(_side_key(False), _side_key(True)))
    )
    return pending.withColumn("ended", lit(False)).unionByName(
        resolved_keys.distinct().withColumn("ended", lit(True)),
        allowMissingColumns=True,
    )


def _overwrite_pending_partitions(
    changes: DataFrame, days: set[int], path: str
) -> None:
    """Overwrite the partitions for ``days`` with the rows still pending after all their changes."""
    join_keys = ["is_order", "id", "at"]
    resolved_keys = changes.filter("ended").select(*join_keys).distinct()
    pending = stash(
        skew_lookup_join(
            changes.filter(~col("ended")), resolved_keys, join_keys, "left_anti"
        )
    )
    partition_column = format_string("waiting-%d", "day").alias("part")
    overwrite_partitions(
        pending.select(*OUTCOME_COLUMNS, partition_column), path, ["part"]
    )
    for day in days - {row.day for row in pending.select("day").distinct().collect()}:
        materialize(
            pending.select(*OUTCOME_COLUMNS).limit(0), f"{path}/part=waiting-{day}"
        )
