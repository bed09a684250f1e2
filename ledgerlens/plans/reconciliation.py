"""Batch reconciliation jobs: the end-to-end pipeline and its individual steps."""

from collections.abc import Sequence
from datetime import datetime, time, timezone
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerlens import rules, schemas
from ledgerlens.operators import channels, reconcile
from ledgerlens.operators.order_feed import build_current_ledger, get_valid_updates
from ledgerlens.operators.staging import stage_purchases
from ledgerlens.operators.stored import IncrementalReconciliation
from ledgerlens.operators.warehouse import CLASSIFIED_VIEW, Warehouse, publish_reports
from ledgerlens.plans import inputs
from ledgerlens.plans.events import run_staging
from ledgerlens.sources.scratch import stash
from ledgerlens.sources.shards import read_events, parse_shard_date
from ledgerlens.sources.sinks import materialize
from ledgerlens.sources.tables import read_ledger, table_path
from ledgerlens.sources.views import register_temp_view, format_parquet_table_ref


def run_reconciliation(
    spark: SparkSession,
    events: str,
    ledger: str,
    out_dir: str,
    *,
    start: str = rules.PERIOD_START,
    end: str = rules.PERIOD_END,
    ledger_format: str = "parquet",
    view_prefix: str = "",
) -> DataFrame:
    """Stage a date range of event shards, reconcile it with a ledger and rank the channels.

    Overwrites the ``purchases`` and ``reconciliation`` tables and publishes the
    ``classified_orders`` and ``channel_health`` views. Each step is fully recomputed from its
    inputs, so an interrupted job is safe to rerun.
    """
    purchases = run_staging(spark, events, out_dir, start=start, end=end)
    reconciled = reconcile.reconcile(
        purchases, read_ledger(spark, ledger, ledger_format)
    )
    _, channel_health = _store_and_publish(reconciled, out_dir, view_prefix)
    return channels.rank_channels(channel_health)


def reconcile_to_channel_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: str = rules.PERIOD_START,
    end: str = rules.PERIOD_END,
    view_prefix: str = "",
) -> DataFrame:
    """Run the full batch pipeline and rank channels by tracked revenue from reversed orders."""
    return run_reconciliation(
        spark,
        table_path(data_dir, "web_events"),
        table_path(data_dir, "ledger_orders"),
        inputs.resolve_output_dir(spark, out_dir),
        start=start,
        end=end,
        view_prefix=view_prefix,
    )


def reconcile_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write purchases joined to their orders, including unmatched rows from both sides."""
    path = f"{inputs.resolve_output_dir(spark, out_dir)}/reconciliation"
    return materialize(_load_and_reconcile(spark, data_dir), path)


def classify_integrity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    view_prefix: str = "",
) -> DataFrame:
    """Publish a view of the reconciled rows with their integrity status and revenue delta.

    ``reconciliation`` is only written for catalog views, which need a backing table.
    """
    reconciled = _load_and_reconcile(spark, data_dir)
    if "." in view_prefix:
        return _store_and_publish(
            reconciled, inputs.resolve_output_dir(spark, out_dir), view_prefix
        )[0]
    return register_temp_view(
        reconcile.classify_integrity(reconciled), view_prefix + CLASSIFIED_VIEW
    )


def label_join_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both join keys of each reconciled row and a label showing which are populated."""
    return _load_and_reconcile(spark, data_dir, ["transaction_id"], ["order_id"])


def add_revenue_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both amounts of each reconciled row and their delta (ledger minus tracked)."""
    amounts = _load_and_reconcile(
        spark, data_dir, ["transaction_id", "ga4_revenue"], ["order_id", "total_price"]
    )
    return reconcile.add_revenue_delta(amounts.drop("join_bucket"))


def publish_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    view_prefix: str = "all_",
) -> DataFrame:
    """Publish both views over all dates and rank the channels in the published channel view."""
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    _, channel_health = _store_and_publish(
        _load_and_reconcile(spark, data_dir), out_dir, view_prefix
    )
    return channels.rank_channels(channel_health)


def run_warehouse_load(
    spark: SparkSession,
    events: str,
    ledger: str,
    out_dir: str,
    database: str,
    *,
    intraday: str | None = None,
    updates: str | None = None,
) -> DataFrame:
    """Load a new warehouse version without downtime for readers and return its channel view.

    ``intraday`` adds provisional purchases for dates without a finalized daily shard, and
    ``updates`` applies the shop's change feed to the ledger.
    """
    daily_events = read_events(spark, events)
    orders = read_ledger(spark, ledger)
    purchases = stage_purchases(daily_events)
    if intraday:
        finalized_dates = [
            row.event_date
            for row in daily_events.select("event_date").distinct().collect()
        ]
        intraday_events = read_events(spark, intraday).filter(
            ~col("event_date").isin(finalized_dates)
        )
        purchases = purchases.union(stage_purchases(intraday_events))
    if updates:
        raw_updates = spark.read.schema(schemas.TABLES["order_updates"]).parquet(
            updates
        )
        orders = build_current_ledger(orders, get_valid_updates(raw_updates))
    warehouse = Warehouse(spark, database, out_dir)
    warehouse.load(purchases, orders)
    return warehouse.channel_health()


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    database: str = "warehouse",
) -> DataFrame:
    """Load a warehouse from snapshots, reload with the live feeds, and return both versions."""
    events, ledger, intraday, updates = (
        table_path(data_dir, name)
        for name in ("web_events", "ledger_orders", "intraday_events", "order_updates")
    )
    load = partial(
        run_warehouse_load,
        spark,
        events,
        ledger,
        inputs.resolve_output_dir(spark, out_dir),
        database,
    )
    first_version = load().select(lit(1).alias("edition"), "*")
    return first_version.union(
        load(intraday=intraday, updates=updates).select(lit(2), "*")
    )


def reconcile_within(
    spark: SparkSession, data_dir: str, *, seconds: int = rules.MATCH_WINDOW_SECONDS
) -> DataFrame:
    """Reconcile by ID, matching only purchases and orders within ``seconds`` of each other."""
    purchases, ledger = inputs.load_purchases_and_ledger(spark, data_dir)
    reconciled = reconcile.reconcile_within(
        stash(purchases.select("transaction_id", "event_timestamp_utc", "ga4_revenue")),
        ledger.select("order_id", "created_at_utc", "total_price"),
        seconds,
    )
    return reconciled.select(*reconciled.drop("join_bucket").columns, "join_bucket")


def run_incremental_load(
    spark: SparkSession, name: str, events: str, ledger: str, out_dir: str
) -> DataFrame:
    """Apply a named load of new events and orders to the transaction-level table.

    A load whose name is already recorded is skipped, so redelivery is idempotent.
    """
    table = IncrementalReconciliation(spark, f"{out_dir}/transactions")
    table.load(
        name, stage_purchases(read_events(spark, events)), read_ledger(spark, ledger)
    )
    return table.read()


def incremental_reconcile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cuts: Sequence[str] = ("20210111", "20210121"),
) -> DataFrame:
    """Backfill the transaction-level table incrementally, skipping completed loads.

    Each shard date in ``cuts`` starts a new load. The last load also includes undated orders.
    Use :func:`run_incremental_load` for data that arrives after the backfill.
    """
    table = IncrementalReconciliation(
        spark, f"{inputs.resolve_output_dir(spark, out_dir)}/transactions"
    )
    load_ranges = {
        f"{lo or 'start'} to {hi or 'end'}": (lo, hi)
        for lo, hi in pairwise([None, *sorted(cuts), None])
    }
    if not set(table.loads_done()) <= set(load_ranges):
        raise ValueError(
            f"the table was started with other loads: {table.loads_done()}"
        )

    purchases, ledger = inputs.load_purchases_and_ledger(spark, data_dir)
    for name, (start, stop) in load_ranges.items():
        purchase_filter = _in_half_open_range(col("event_date"), start, stop)
        order_filter = _in_half_open_range(
            col("created_at_utc"), _to_utc_midnight(start), _to_utc_midnight(stop)
        )
        if stop is None:
            order_filter |= col("created_at_utc").isNull()
        table.load(name, purchases.filter(purchase_filter), ledger.filter(order_filter))
    return table.read()


def _load_and_reconcile(
    spark: SparkSession,
    data_dir: str,
    purchase_columns: Sequence[str] = ("*",),
    order_columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Load purchases and orders and reconcile the selected columns.

    Purchases are materialized so that hot key detection does not rescan the event log.
    """
    purchases, ledger = inputs.load_purchases_and_ledger(spark, data_dir)
    return reconcile.reconcile(
        stash(purchases.select(*purchase_columns)), ledger.select(*order_columns)
    )


def _store_and_publish(
    reconciled: DataFrame, out_dir: str, prefix: str
) -> list[DataFrame]:
    spark = reconciled.sparkSession
    path = f"{out_dir}/reconciliation"
    materialize(reconciled, path)
    return publish_reports(spark, format_parquet_table_ref(spark, path), prefix)


def _to_utc_midnight(day: str | None) -> datetime | None:
    return (
        datetime.combine(parse_shard_date(day), time(), timezone.utc) if day else None
    )


def _in_half_open_range(value: Column, first, stop) -> Column:
    meets_lower_bound = lit(True) if first is None else value >= first
    return meets_lower_bound if stop is None else meets_lower_bound & (value < stop)
