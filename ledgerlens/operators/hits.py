"""Deduplicate, route and audit hits. Most events arrive on both the browser and server feeds.

``assign_event_id``, ``route_by_consent`` and ``forward_events`` also support streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    struct,
    timestamp_micros,
    when,
)

from ledgerlens import rules
from ledgerlens.functions.amounts import null_to_zero, percent
from ledgerlens.functions.labels import is_granted, is_purchase_event, is_reversed
from ledgerlens.functions.params import tracked_revenue
from ledgerlens.functions.times import utc_date
from ledgerlens.operators.skew import skew_lookup_join
from ledgerlens.operators.totals import aggregate_by_transaction

ANALYTICS = "analytics"
ADVERTISING = "advertising"
DELIVER = "deliver"

# Columns that must be null in anonymized hits.
IDENTIFYING_COLUMNS = (
    "user_pseudo_id",
    "server_cookie_id",
    "ip_address",
    "user_properties",
)


@dataclass(frozen=True)
class ForwardingTarget:
    """A recipient of server hits. An allow-list of ``None`` permits all keys."""

    name: str
    params: Sequence[str] | None = None
    user_properties: Sequence[str] | None = None
    redact_ip: bool = False


DEFAULT_TARGETS = (
    ForwardingTarget("full"),
    ForwardingTarget(
        "restricted", ("transaction_id", "value"), ("tier",), redact_ip=True
    ),
)


def dedupe_hits(hits: DataFrame) -> DataFrame:
    """Deduplicate hits by ``hit_id``. Replays are exact duplicates, so any of them can be kept.

    Spark applies the row_number filter map-side, which is cheaper than aggregating nested columns.
    """
    row_number = F.row_number().over(
        Window.partitionBy("hit_id").orderBy("received_at")
    )
    return hits.withColumn("_copy", row_number).filter(col("_copy") == 1).drop("_copy")


def assign_event_id(hits: DataFrame) -> DataFrame:
    """Add an ``event_id`` shared by the browser and server hits of an event.

    The id is null if any component is null, since skipping it would merge unrelated events.
    """
    sep = lit("_")
    timestamp = col("event_timestamp").cast("string")
    return hits.withColumn(
        "event_id", concat("event_name", sep, "transaction_id", sep, timestamp)
    )


def event_dedup_key() -> list[Column]:
    """Return the deduplication key columns: the event id, or the hit id if that is null."""
    return [
        col("event_id"),
        when(col("event_id").isNull(), col("hit_id")).alias("own_id"),
    ]


def dedupe_dual_tagged(hits: DataFrame) -> DataFrame:
    """Keep the earliest hit per event across feeds, adding ``event_id`` and a ``copies`` count."""
    first_hit = min_by(struct(*hits.columns), struct("received_at", "hit_id"))
    events = (
        assign_event_id(dedupe_hits(hits))
        .groupBy(*event_dedup_key())
        .agg(first_hit.alias("first"), count("*").alias("copies"))
    )
    return events.select("first.*", "event_id", "copies")


def route_by_consent(hits: DataFrame) -> DataFrame:
    """Copy each hit to every ``destination`` that its consent allows.

    Advertising requires ``ad_storage``. Analytics always gets a copy, which is ``anonymized``
    unless both ``ad_storage`` and ``analytics_storage`` are granted.
    """
    has_ad_consent = is_granted("ad_storage")
    destinations = when(has_ad_consent, lit([ANALYTICS, ADVERTISING])).otherwise(
        lit([ANALYTICS])
    )
    has_full_consent = has_ad_consent & is_granted("analytics_storage")
    routed = hits.withColumn("destination", explode(destinations)).withColumn(
        "anonymized", (col("destination") == ANALYTICS) & ~has_full_consent
    )
    keep_identifiers = ~col("anonymized")
    return routed.withColumns(
        {name: when(keep_identifiers, col(name)) for name in IDENTIFYING_COLUMNS}
    )


def forward_events(
    hits: DataFrame, targets: Sequence[ForwardingTarget] = DEFAULT_TARGETS
) -> DataFrame:
    """Copy each hit to every ``target``, applying the target's allow-lists and IP redaction."""
    payloads = [
        struct(
            lit(target.name).alias("target"),
            _allowed("event_params", target.params).alias("event_params"),
            _allowed("user_properties", target.user_properties).alias(
                "user_properties"
            ),
            when(lit(not target.redact_ip), col("ip_address")).alias("ip_address"),
        )
        for target in targets
    ]
    shared_cols = hits.drop("event_params", "user_properties", "ip_address").columns
    return hits.select(*shared_cols, inline(array(*payloads)))


def build_forwarding_manifest(forwarded: DataFrame) -> DataFrame:
    """List the parameter keys, user property keys and IP address forwarded per hit and target."""
    return forwarded.select(
        "hit_id",
        "target",
        "event_name",
        array_join("event_params.key", ",").alias("param_keys"),
        array_join("user_properties.key", ",").alias("property_keys"),
        "ip_address",
    )


def find_consent_conflicts(hits: DataFrame) -> DataFrame:
    """Return events with advertising consent on some hits but not on others.

    The first hit determines routing. If ``was_advertised`` is true, the event went to advertisers
    even though another hit withheld consent. Otherwise a conversion was withheld unnecessarily.
    """
    has_ad_consent = is_granted("ad_storage")
    first_hit = F.min(
        struct("received_at", "hit_id", "feed", has_ad_consent.alias("granted"))
    )
    events = (
        dedupe_hits(assign_event_id(hits).dropna(subset="event_id"))
        .groupBy("event_id")
        .agg(
            count_if(has_ad_consent).alias("granting_hits"),
            count_if(~has_ad_consent).alias("withholding_hits"),
            first_hit["feed"].alias("first_feed"),
            first_hit["granted"].alias("was_advertised"),
        )
    )
    return events.filter((col("granting_hits") > 0) & (col("withholding_hits") > 0))


def compute_feed_coverage(hits: DataFrame) -> DataFrame:
    """Count daily conversions by source feed, and how many lack advertising consent."""
    conversions = (
        _filter_conversion_hits(hits)
        .filter(col("feed").isin(rules.BROWSER_FEED, rules.SERVER_FEED))
        .groupBy("transaction_id", "event_timestamp")
        .agg(
            bool_or(col("feed") == rules.BROWSER_FEED).alias("browser"),
            bool_or(col("feed") == rules.SERVER_FEED).alias("server"),
            bool_or(is_granted("ad_storage")).alias("consented"),
        )
    )
    in_browser_feed = col("browser")
    in_server_feed = col("server")
    daily_counts = conversions.groupBy(
        utc_date(timestamp_micros("event_timestamp")).alias("day")
    ).agg(
        count("*").alias("conversions"),
        count_if(in_browser_feed & in_server_feed).alias("both_feeds"),
        count_if(~in_server_feed).alias("browser_only"),
        count_if(~in_browser_feed).alias("server_only"),
        count_if(~col("consented")).alias("consent_blocked"),
    )
    return daily_counts.withColumn(
        "recovered_pct", percent(col("server_only"), col("conversions"))
    )


def check_server_order_recovery(
    purchases: DataFrame, ledger: DataFrame, hits: DataFrame
) -> DataFrame:
    """Check whether each untracked order id is in the server feed and has advertising consent."""
    untracked_ids = (
        aggregate_by_transaction(purchases, ledger)
        .filter(col("purchase_rows") == 0)
        .select("transaction_id")
    )
    server_purchases = (
        hits.filter(is_purchase_event() & (col("feed") == rules.SERVER_FEED))
        .groupBy("transaction_id")
        .agg(
            count_distinct("hit_id").alias("server_hits"),
            F.min("received_at").alias("first_received_at"),
            bool_or(is_granted("ad_storage")).alias("consented"),
        )
    )
    has_ad_consent = col("consented")
    outcome = (
        when(has_ad_consent, "recovered")
        .when(~has_ad_consent, "analytics_only")
        .otherwise("lost")
    )
    return untracked_ids.join(server_purchases, "transaction_id", "left").select(
        col("transaction_id").alias("order_id"),
        null_to_zero("server_hits").alias("server_hits"),
        "first_received_at",
        outcome.alias("outcome"),
    )


def find_conversion_retractions(
    hits: DataFrame, latest_updates: DataFrame
) -> DataFrame:
    """Return conversions sent to advertisers whose order is now reversed."""
    sent_conversions = assign_event_id(
        _filter_conversion_hits(hits).filter(is_granted("ad_storage"))
    ).select("event_id", "transaction_id", "hit_id", tracked_revenue().alias("revenue"))
    reversals = latest_updates.filter(is_reversed()).select(
        col("order_id").alias("transaction_id"),
        "financial_status",
        col("updated_at_utc").alias("reversed_at"),
    )
    return (
        skew_lookup_join(sent_conversions, reversals, ["transaction_id"], "inner")
        .groupBy("event_id", "transaction_id", "financial_status", "reversed_at")
        .agg(min_by("revenue", "hit_id").alias("revenue"))
        .select(
            "event_id", "transaction_id", "revenue", "financial_status", "reversed_at"
        )
    )


def build_verified_conversions(ledger: DataFrame, hits: DataFrame) -> DataFrame:
    """Return one row per order id with an ``outcome`` of ``deliver`` or the first rejection reason.

    Delivered orders use their lowest price as the conversion value and take the event from their
    earliest consented hit. Placeholder ids are excluded.
    """
    consented_timestamp = when(is_granted("ad_storage"), col("event_timestamp"))
    conversion_hits = _filter_conversion_hits(hits).select(
        "transaction_id", consented_timestamp.alias("granted")
    )
    filtered_ledger = ledger.filter(~col("order_id").isin(*rules.PLACEHOLDER_IDS))
    orders = aggregate_by_transaction(
        conversion_hits,
        filtered_ledger,
        price=F.min("total_price"),
        event_timestamp=F.min("granted"),
    )
    outcome = (
        when(col("reversed_rows") > 0, "reversed")
        .when(null_to_zero("price") <= 0, "unpriced")
        .when(col("purchase_rows") == 0, "untracked")
        .when(col("event_timestamp").isNull(), "no_consent")
        .otherwise(DELIVER)
    )
    conversion_cols = {
        "event_id": col("event_id"),
        "converted_at": timestamp_micros("event_timestamp"),
        "conversion_value": col("price"),
    }
    events = assign_event_id(orders.withColumn("event_name", lit(rules.PURCHASE_EVENT)))
    return events.filter(col("order_rows") > 0).select(
        col("transaction_id").alias("order_id"),
        outcome.alias("outcome"),
        *[
            when(outcome == DELIVER, value).alias(name)
            for name, value in conversion_cols.items()
        ],
    )


def _filter_conversion_hits(hits: DataFrame) -> DataFrame:
    has_event_key = (
        col("transaction_id").isNotNull() & col("event_timestamp").isNotNull()
    )
    return hits.filter(is_purchase_event() & has_event_key)


def _allowed(column: str, allowed_keys: Sequence[str] | None) -> Column:
    if allowed_keys is None:
        return col(column)
    return F.filter(column, lambda entry: entry["key"].isin(list(allowed_keys)))
