"""Streaming jobs that process new files as they are added to a data directory's tables.

Each job consumes any unprocessed files and returns its stored output. Rerun with the same
``out_dir`` to resume, or set the trigger interval ``every`` (e.g. ``1 minute``) to keep it running.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.hits import build_forwarding_manifest
from ledgerlens.operators.staging import stage_purchases
from ledgerlens.plans.inputs import resolve_output_dir
from ledgerlens.streaming import collection, intraday, reconcile, verdicts
from ledgerlens.streaming.runner import (
    StreamingJob,
    read_parquet_stream,
    read_table_stream,
)


def stream_stage_purchases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Stage purchases from the intraday export as it arrives."""
    events = read_table_stream(spark, data_dir, "intraday_events")
    return intraday.stream_purchases(
        events, resolve_output_dir(spark, out_dir), every
    ).wait()


def stream_validate_intraday(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Validate incoming events, count failures per hour and quarantine invalid events."""
    events = read_table_stream(spark, data_dir, "intraday_events")
    return intraday.validate_events(
        events, resolve_output_dir(spark, out_dir), every
    ).wait()


def stream_duplicate_fires(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Flag a transaction ID as soon as its second purchase event arrives."""
    events = read_table_stream(spark, data_dir, "intraday_events")
    return intraday.flag_duplicate_fires(
        events, resolve_output_dir(spark, out_dir), every
    ).wait()


def stream_collect_and_route(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate incoming events and route each to the destinations its consent allows."""
    hits = read_table_stream(spark, data_dir, "tag_hits")
    job = collection.collect_and_route(
        [hits], resolve_output_dir(spark, out_dir), every
    )
    return job.wait().select(
        "hit_id", "destination", "event_id", "feed", "user_pseudo_id", "ip_address"
    )


def stream_forward_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Forward each incoming server hit once to every target and return the manifest."""
    hits = read_table_stream(spark, data_dir, "tag_hits")
    job = collection.forward_server_hits(
        hits, resolve_output_dir(spark, out_dir), every
    )
    return build_forwarding_manifest(job.wait())


def stream_server_feed_outages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Report periods when server feed volume drops far below browser feed volume."""
    hits = read_table_stream(spark, data_dir, "tag_hits")
    return collection.monitor_server_feed(
        hits, resolve_output_dir(spark, out_dir), every
    ).wait()


def stream_reconcile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Match and classify incoming purchases and orders, allowing arbitrarily late matches."""
    input_streams = _stream_purchases(spark, data_dir), read_table_stream(
        spark, data_dir, "ledger_orders"
    )
    return reconcile.reconcile_stream(
        *input_streams, resolve_output_dir(spark, out_dir), every
    ).wait()


def stream_divergence_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Compare purchase and order counts in a one-hour sliding window to catch broken tags early."""
    input_streams = _stream_purchases(spark, data_dir), read_table_stream(
        spark, data_dir, "ledger_orders"
    )
    return verdicts.monitor_divergence(
        *input_streams, resolve_output_dir(spark, out_dir), every
    ).wait()


def stream_phantom_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Reclassify tracked transactions as voids and refunds arrive, even out of order.

    The event log is first staged into the ``purchases`` table, which feeds the classification.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    events = read_table_stream(spark, data_dir, "web_events")
    staged = intraday.stream_purchases(events, out_dir).wait()
    purchases = read_parquet_stream(
        spark, f"{out_dir}/purchases", staged.schema.toDDL()
    )
    updates = read_table_stream(spark, data_dir, "order_updates")
    job = verdicts.correct_phantoms(purchases, updates, out_dir, every)
    staging_queries = (
        intraday.stream_purchases(events, out_dir, every).queries if every else []
    )
    return StreamingJob([*staging_queries, *job.queries], job.read).wait()


def _stream_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_purchases(read_table_stream(spark, data_dir, "web_events"))
