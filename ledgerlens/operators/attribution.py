"""Find where UTM campaign tags are lost, and recover them.

A cached page can assign the same visitor id to a large share of shoppers. To handle that skew,
these jobs pre-aggregate by time bucket instead of sorting all of a visitor's events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    posexplode,
    struct,
    timestamp_micros,
    when,
    zip_with,
)

from ledgerlens import rules
from ledgerlens.functions.amounts import total
from ledgerlens.functions.labels import is_purchase_event, is_tagged
from ledgerlens.functions.ordering import nulls_last_key
from ledgerlens.functions.params import param, tracked_revenue
from ledgerlens.functions.text import url_decode, url_host, url_query_value
from ledgerlens.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE, floor_div
from ledgerlens.operators.detectors import REFERRER_PARAM
from ledgerlens.operators.ordered import BlockedWindow
from ledgerlens.operators.referrers import with_paid_source
from ledgerlens.operators.skew import apply_bloom_filter, repeat_rows
from ledgerlens.operators.staging import stage_purchases
from ledgerlens.sources.scratch import stash

_TIME_BUCKET_SIZE = 5 * MICROS_PER_MINUTE
_URL_UTM_COLUMNS = ("url_source", "url_medium", "url_campaign")


def recover_utm_from_url(events: DataFrame) -> DataFrame:
    """Return untagged events whose page URL has a UTM source, with the tags parsed from it."""
    parsed = _with_url_utm(events.filter(_may_have_url_utm()))
    projected = parsed.select(
        "event_timestamp", "event_name", "user_pseudo_id", *_URL_UTM_COLUMNS
    )
    return projected.filter(is_tagged(col("url_source")))


def recover_last_touch(events: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Attribute each untagged purchase to its visitor's latest tagged event in the lookback window."""
    purchases = _flatten_events(events.filter(is_purchase_event()))
    untagged = purchases.filter(_is_purchase() & ~is_tagged(col("utm_source")))
    return _with_last_touch(
        untagged.drop(*rules.CAMPAIGN_TAGS), _flatten_events(events), lookback_days
    ).select(
        "transaction_id",
        "user_pseudo_id",
        timestamp_micros("event_timestamp").alias("event_timestamp_utc"),
        "ga4_revenue",
        timestamp_micros(-col("touch.age")).alias("touch_at"),
        *[col(f"touch.utm_{field}").alias(f"touch_{field}") for field in rules.CHANNEL],
    )


def compute_recovered_channel_revenue(
    events: DataFrame, paid_referrers: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Return purchases and revenue per channel, before and after recovering lost campaign tags.

    Untagged events use the tags in their URL. Purchases that are still untagged fall back to their
    last touch, then to the paid channel that referred them. Overall totals are unchanged.
    """
    original_tags = struct(*[param(tag).alias(tag) for tag in rules.CAMPAIGN_TAGS])
    url_tags = struct(
        *[col(f"url_{field}").alias(f"utm_{field}") for field in rules.CHANNEL]
    )
    recovered_tags = (
        when(is_tagged(col("url_source")), url_tags)
        .otherwise(original_tags)
        .alias("after")
    )
    event_keys = ("user_pseudo_id", "event_timestamp")

    purchase_events = _with_url_utm(events.filter(is_purchase_event()))
    staged = stage_purchases(
        purchase_events,
        REFERRER_PARAM,
        carry=[*event_keys, original_tags.alias("before"), recovered_tags],
    )
    referrer_source = when(
        col("session_source") == rules.DIRECT_TRAFFIC, col("paid_source")
    )
    purchases = stash(
        with_paid_source(staged, paid_referrers).select(
            *event_keys, "ga4_revenue", "before", "after", referrer_source.alias("paid")
        )
    )
    has_tags = is_tagged(col("after.utm_source"))
    touches = (
        _with_url_utm(events)
        .select(*event_keys, recovered_tags)
        .select(*event_keys, "after.*")
    )
    null_tag = lit(None).cast("string")
    paid_tags = when(col("paid").isNotNull(), array("paid", null_tag, null_tag))

    def to_tag_array(name: str) -> Column:
        tag_array = array(*[col(name)[tag] for tag in rules.CAMPAIGN_TAGS])
        return when(col(name).isNotNull(), tag_array)

    with_touch = _with_last_touch(purchases.filter(~has_tags), touches, lookback_days)
    attributed_tags = coalesce(to_tag_array("touch"), paid_tags, to_tag_array("after"))
    reattributed = with_touch.select(
        "ga4_revenue", to_tag_array("before"), attributed_tags
    )
    already_tagged = purchases.filter(has_tags).select(
        "ga4_revenue", to_tag_array("before"), to_tag_array("after")
    )
    return _aggregate_channel_reattribution(
        reattributed.union(already_tagged).toDF("revenue", "before", "after")
    )


def _aggregate_channel_reattribution(attributions: DataFrame) -> DataFrame:
    """Aggregate purchases and revenue by their ``before`` and ``after`` tag arrays."""
    defaults = lit(list(rules.DEFAULT_CHANNEL.values()))
    before, after = (
        zip_with(name, defaults, lambda tag, default: coalesce(tag, default))
        for name in ("before", "after")
    )
    exploded = attributions.select(
        "revenue",
        (before != after).alias("moved"),
        posexplode(array(before, after)).alias("end", "channel"),
    )
    is_before = col("end") == 0
    is_after = col("end") == 1
    channel_columns = [
        col("channel")[index].alias(field) for index, field in enumerate(rules.CHANNEL)
    ]
    return exploded.groupBy(*channel_columns).agg(
        count_if(is_before).alias("purchases_before"),
        count_if(is_after).alias("purchases_after"),
        total("revenue", is_before).alias("revenue_before"),
        total("revenue", is_after).alias("revenue_after"),
        total("revenue", is_after & col("moved")).alias("revenue_in"),
        total("revenue", is_before & col("moved")).alias("revenue_out"),
    )


def _may_have_url_utm() -> Column:
    return ~is_tagged(param("utm_source")) & param("page_location").contains(
        "utm_source="
    )


def _with_url_utm(events: DataFrame) -> DataFrame:
    """Add ``_URL_UTM_COLUMNS``, parsed from the page URL of each untagged event."""
    url = when(_may_have_url_utm(), param("page_location"))
    encoded_tags = {
        f"url_{field}": url_query_value(url, f"utm_{field}") for field in rules.CHANNEL
    }
    decoded_tags = struct(*[url_decode(col(name)).alias(name) for name in encoded_tags])
    # The inline generator blocks predicate pushdown. A pushed-down filter would reparse each URL
    # for every reference to the source column.
    return events.withColumns(encoded_tags).select(
        *events.columns, inline(array(decoded_tags))
    )


def _with_last_touch(
    purchases: DataFrame, events: DataFrame, lookback_days: int
) -> DataFrame:
    """Add ``touch``: the tags and negated timestamp (``age``) of the visitor's latest tagged event.

    Touches and purchases are unioned into one timeline per visitor. A Bloom filter prunes the
    events of visitors absent from ``purchases`` before the shuffle.
    """
    event_time = col("event_timestamp")
    visitor_keys = ["user_pseudo_id"]
    distinct_purchases = stash(
        purchases.groupBy(*purchases.columns).agg(count("*").alias("copies"))
    )
    tagged_events = events.dropna(subset=visitor_keys).filter(
        is_tagged(col("utm_source"))
    )
    touch_sort_key = nulls_last_key(["age", *rules.CAMPAIGN_TAGS]).alias("offer")
    candidates = apply_bloom_filter(
        tagged_events, distinct_purchases, visitor_keys
    ).withColumn("age", -event_time)
    touches = stash(
        candidates.select(*visitor_keys, event_time, touch_sort_key).distinct()
    )
    # Every touch has a visitor id, so purchases with a null id share a partition and match nothing.
    timeline = distinct_purchases.unionByName(touches, allowMissingColumns=True)
    timeline = timeline.withColumn("visitor", struct(*visitor_keys))
    window = BlockedWindow(
        ["visitor"], event_time, _TIME_BUCKET_SIZE, wanted=col("copies").isNotNull()
    )
    touch_in_lookback = when(
        -col("latest.age") >= event_time - lookback_days * MICROS_PER_DAY, col("latest")
    )
    with_touch = window.minima(timeline, latest=col("offer"))
    return repeat_rows(
        with_touch.select(
            *distinct_purchases.columns, touch_in_lookback.alias("touch")
        ),
        "copies",
    )


def compute_session_revenue(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessionize events and return one row per session, with its revenue and first-touch source.

    A session ends after more than ``gap_minutes`` of inactivity. Events in the same gap-sized time
    bucket always share a session, so buckets are aggregated first and only their boundaries compared.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    event_time = col("event_timestamp")
    touch = when(is_tagged(col("utm_source")), struct(event_time, "utm_source"))
    buckets = (
        _flatten_events(events.filter(col("user_pseudo_id").isNotNull()))
        .groupBy("user_pseudo_id", floor_div(event_time, gap_micros).alias("block"))
        .agg(
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
            count("*").alias("events"),
            count_if(_is_purchase()).alias("purchases"),
            total("ga4_revenue", _is_purchase()).alias("revenue"),
            F.min(touch).alias("touch"),
        )
    )
    visitor_window = Window.partitionBy("user_pseudo_id").orderBy("block")
    is_new_session = col("first") - lag("last").over(visitor_window) > gap_micros
    source = coalesce(
        F.min("touch")["utm_source"], lit(rules.DEFAULT_CHANNEL["source"])
    )
    return (
        buckets.withColumn("session", count_if(is_new_session).over(visitor_window))
        .groupBy("user_pseudo_id", "session")
        .agg(
            timestamp_micros(F.min("first")).alias("session_start"),
            timestamp_micros(F.max("last")).alias("session_end"),
            *[F.sum(name).alias(name) for name in ("events", "purchases", "revenue")],
            source.alias("source"),
        )
        .drop("session")
    )


def find_utm_loss_points(events: DataFrame) -> DataFrame:
    """Count sessions by the event name and host where they first lost their UTM tags."""
    session_keys = ["user_pseudo_id", "session_id"]
    has_tags = is_tagged(param("utm_source"))
    session_events = events.select(
        "user_pseudo_id",
        param("session_id", "int_value").alias("session_id"),
        col("event_timestamp").alias("at"),
        "event_name",
        has_tags.alias("tagged"),
        when(~has_tags, url_host(param("page_location"))).alias("host"),
    )

    def keep_if_after_first_tag(event_column: str) -> Column:
        return when(col(f"{event_column}.at") > col("tagged_at"), col(event_column))

    # Each time bucket has two candidates: its first untagged event, which applies if an earlier
    # bucket was tagged, and its first untagged event after its own first tagged event.
    bucket_keys = [*session_keys, "block"]
    first_tagged_at = F.min(when(col("tagged"), col("at")))
    buckets = (
        session_events.dropna(subset=session_keys)
        .distinct()
        .withColumn("block", floor_div(col("at"), _TIME_BUCKET_SIZE))
        .withColumn("tagged_at", first_tagged_at.over(Window.partitionBy(*bucket_keys)))
        .withColumn(
            "untagged",
            when(~col("tagged"), nulls_last_key(["at", "event_name", "host"])),
        )
        .groupBy(*bucket_keys)
        .agg(
            F.min("tagged_at").alias("tagged_at"),
            F.min("untagged").alias("untagged"),
            F.min(keep_if_after_first_tag("untagged")).alias("own_loss"),
            bool_or(is_purchase_event()).alias("bought"),
        )
    )
    sessions = (
        buckets.withColumn(
            "tagged_at", F.min("tagged_at").over(Window.partitionBy(*session_keys))
        )
        .groupBy(*session_keys)
        .agg(
            F.min(coalesce(keep_if_after_first_tag("untagged"), "own_loss")).alias(
                "loss"
            ),
            bool_or("bought").alias("bought"),
        )
    )
    return (
        sessions.dropna(subset="loss")
        .groupBy("loss.event_name", "loss.host")
        .agg(count("*").alias("sessions"), count_if("bought").alias("buying_sessions"))
    )


def _flatten_events(events: DataFrame) -> DataFrame:
    """Select each event's visitor, timestamp and tags, plus the id and revenue of purchase events."""
    return events.select(
        "user_pseudo_id",
        "event_timestamp",
        *[param(tag).alias(tag) for tag in rules.CAMPAIGN_TAGS],
        when(is_purchase_event(), param("transaction_id")).alias("transaction_id"),
        when(is_purchase_event(), tracked_revenue()).alias("ga4_revenue"),
    )


def _is_purchase() -> Column:
    return col("transaction_id").isNotNull()
