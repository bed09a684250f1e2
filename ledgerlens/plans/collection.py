"""Batch jobs that process the browser and server hit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from ledgerlens import rules
from ledgerlens.functions.amounts import null_to_zero
from ledgerlens.operators import hits
from ledgerlens.operators.order_feed import build_current_ledger, get_latest_updates
from ledgerlens.plans import inputs
from ledgerlens.sources.scratch import stash
from ledgerlens.sources.sinks import materialize
from ledgerlens.sources.tables import read_table


def assign_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each hit an event ID that is consistent across the browser and server feeds."""
    return hits.assign_event_id(_read_tag_hits(spark, data_dir)).select(
        "hit_id", "feed", "event_id"
    )


def dedupe_dual_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate hits across feeds, keeping the first hit for each event."""
    detail_columns = ("event_name", "transaction_id", "feed", "received_at")
    tag_hits = _read_tag_hits(spark, data_dir).select(
        "hit_id", "event_timestamp", *detail_columns
    )
    return hits.dedupe_dual_tagged(tag_hits).select(
        "hit_id", "event_id", *detail_columns, "copies"
    )


def route_by_consent(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route hits by consent, write ``routed`` partitioned by destination and return the routing."""
    routed = hits.route_by_consent(hits.dedupe_hits(_read_tag_hits(spark, data_dir)))
    path = f"{inputs.resolve_output_dir(spark, out_dir)}/routed"
    return materialize(routed, path, partition_by=["destination"]).select(
        "hit_id",
        "destination",
        "anonymized",
        "event_name",
        "transaction_id",
        "user_pseudo_id",
        "server_cookie_id",
        "ip_address",
        null_to_zero(array_size("user_properties")).alias("property_count"),
    )


def forward_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each server hit once per target partition of ``forwarded`` and return the manifest."""
    server_hits = _read_tag_hits(spark, data_dir).filter(
        col("feed") == rules.SERVER_FEED
    )
    forwarded = hits.forward_events(hits.dedupe_hits(server_hits))
    path = f"{inputs.resolve_output_dir(spark, out_dir)}/forwarded"
    return hits.build_forwarding_manifest(
        materialize(forwarded, path, partition_by=["target"])
    )


def consent_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose duplicate hits have conflicting advertising consent."""
    return hits.find_consent_conflicts(_read_tag_hits(spark, data_dir))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily conversions captured by only one feed or withheld for lack of consent."""
    return hits.compute_feed_coverage(_read_tag_hits(spark, data_dir))


def server_recovered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each order missing from analytics can be recovered from the server feed."""
    return hits.check_server_order_recovery(
        *inputs.load_purchases_and_ledger(spark, data_dir),
        _read_tag_hits(spark, data_dir),
    )


def conversion_retractions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``retractions`` with previously sent conversions to retract from ad bidding."""
    latest_updates = get_latest_updates(inputs.load_valid_updates(spark, data_dir))
    retractions = hits.find_conversion_retractions(
        _read_tag_hits(spark, data_dir), latest_updates
    )
    return materialize(
        retractions, f"{inputs.resolve_output_dir(spark, out_dir)}/retractions"
    )


def verified_conversion_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``conversions`` (verified for bidding) and ``held_back`` (excluded, with reasons).

    Both reflect the ledger with the change feed applied, so a rerun retracts reversed orders.
    """
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    ledger = build_current_ledger(
        inputs.load_ledger(spark, data_dir), inputs.load_valid_updates(spark, data_dir)
    )
    orders = stash(
        hits.build_verified_conversions(ledger, _read_tag_hits(spark, data_dir))
    )
    is_delivered = col("outcome") == hits.DELIVER
    materialize(orders.filter(is_delivered).drop("outcome"), f"{out_dir}/conversions")
    materialize(
        orders.filter(~is_delivered).select("order_id", "outcome"),
        f"{out_dir}/held_back",
    )
    return orders


def _read_tag_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tag_hits")
