"""Detect tracking incidents from the hourly ratio of purchases to orders.

A segment is a browser, a stream, both, or the whole site; null means "all". The ledger has no
stream id, so a stream's purchases are compared with all orders for the segment's browser.
After the first aggregation there is one row per segment and hour, regardless of traffic volume.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    cume_dist,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    percent_rank,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from ledgerlens import rules
from ledgerlens.functions.amounts import null_to_zero, total
from ledgerlens.functions.labels import is_purchase_event
from ledgerlens.functions.times import MICROS_PER_HOUR, floor_div
from ledgerlens.operators.timing import estimate_clock_offset
from ledgerlens.sources.scratch import stash

MIN_SCORE = 12.0

# Ratio shifts that the CUSUM test is tuned for; larger shifts are detected sooner.
_CHANGES = {"drop": 0.5, "surge": 1.5}

_MIN_DISPERSION = 0.5

_SEGMENT_COLUMNS = ("browser", "stream_id")
_COUNT_COLUMNS = ("purchases", "repeats", "orders")


def detect_incidents(
    purchases: DataFrame,
    ledger: DataFrame,
    hits: DataFrame,
    cutover: datetime = rules.CUTOVER,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return one row per incident, with its segment, time span, size and likely cause.

    ``purchases`` must include ``browser`` and ``stream_id``. ``score`` is the log-likelihood ratio
    for the span's purchase ratio differing from the baseline. An incident appears in every segment
    that overlaps the affected one; only the highest-scoring segment is reported.
    """
    hourly_df = _with_expected_purchases(
        stash(_aggregate_segment_hours(purchases, ledger)), cutover
    )
    spans = stash(_detect_cusum_spans(hourly_df).filter(col("score") >= min_score))
    return _with_cause(_drop_weaker_overlaps(spans), hits).select(
        *_SEGMENT_COLUMNS,
        timestamp_micros(col("first_hour") * MICROS_PER_HOUR).alias("incident_start"),
        timestamp_micros((col("last_hour") + 1) * MICROS_PER_HOUR).alias(
            "incident_end"
        ),
        "direction",
        "orders",
        "purchases",
        col("expected").alias("expected_purchases"),
        "score",
        "likely_cause",
    )


def _epoch_hour(timestamp_col: str) -> Column:
    return floor_div(unix_micros(timestamp_col), MICROS_PER_HOUR).alias("hour")


def _aggregate_segment_hours(purchases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count purchases, duplicates and orders per segment and hour, correcting stream clock skew."""
    browser = coalesce("browser", lit(rules.NOT_SET)).alias("browser")
    has_valid_id = ~col("transaction_id").isin(*rules.PLACEHOLDER_IDS)
    duplicate_count = count_if(has_valid_id) - count_distinct(
        when(has_valid_id, col("transaction_id"))
    )
    clock_offsets = estimate_clock_offset(purchases, ledger).select(
        "stream_id", "offset_hours"
    )
    purchase_counts = stash(
        purchases.groupBy(browser, "stream_id", _epoch_hour("event_timestamp_utc"))
        .agg(count("*").alias("purchases"), duplicate_count.alias("repeats"))
        .join(clock_offsets, "stream_id", "left")
        .withColumn("hour", col("hour") + null_to_zero("offset_hours"))
        .groupingSets(
            [
                ["hour"],
                ["hour", "browser"],
                ["hour", "stream_id"],
                ["hour", *_SEGMENT_COLUMNS],
            ],
            "hour",
            *_SEGMENT_COLUMNS,
        )
        .agg(F.sum("purchases").alias("purchases"), F.sum("repeats").alias("repeats"))
    )
    order_counts = (
        ledger.dropna(subset=["order_id", "created_at_utc"])
        .select(browser, _epoch_hour("created_at_utc"))
        .groupingSets([["hour"], ["hour", "browser"]], "hour", "browser")
        .agg(count("*").alias("orders"))
    )
    # Wrap the join key in a struct so that null ("all browsers") matches like any other value.
    browser_key = struct("browser").alias("of")
    streams = (
        purchase_counts.dropna(subset="stream_id")
        .select(browser_key, "stream_id")
        .distinct()
    )
    stream_order_counts = order_counts.select("*", browser_key).join(streams, "of")
    return (
        purchase_counts.unionByName(order_counts, allowMissingColumns=True)
        .unionByName(stream_order_counts.drop("of"), allowMissingColumns=True)
        .groupBy(*_SEGMENT_COLUMNS, "hour")
        .agg(*[total(name).alias(name) for name in _COUNT_COLUMNS])
    )


def _with_expected_purchases(hourly_df: DataFrame, cutover: datetime) -> DataFrame:
    """Add the purchases ``expected`` at the segment's baseline ratio, and their ``dispersion``.

    Both are estimated separately before and after the cutover, from incident-free days. Those days
    are identified using an initial ratio from the middle 60% of days. That trimmed ratio alone
    would be too low for a low-traffic segment whose few purchases all fall on the trimmed days.
    """
    period_keys = [
        *_SEGMENT_COLUMNS,
        timestamp_micros(col("hour") * MICROS_PER_HOUR) >= cutover,
    ]
    period_window = Window.partitionBy(*period_keys)
    day_window = Window.partitionBy(*period_keys, floor_div(col("hour"), 24))
    ratio_window = period_window.orderBy(
        col("day_purchases") / greatest("day_orders", lit(1))
    )
    within_trim_bounds = (cume_dist().over(ratio_window) >= 0.2) & (
        percent_rank().over(ratio_window) <= 0.8
    )

    def sum_baseline(value: Column) -> Column:
        return F.sum(when(col("ordinary"), value)).over(period_window)

    purchases = col("purchases")
    orders = col("orders")
    expected = col("expected")
    ratio = try_divide(sum_baseline(purchases), sum_baseline(orders))
    day_expected = col("day_orders") * ratio
    within_tolerance = F.abs(col("day_purchases") - day_expected) <= 3 * sqrt(
        day_expected + 1
    )
    # Purchases track orders closely, so their variance is lower than for independent counts. A
    # segment covering a small fraction of the orders still has at least binomial variance.
    dispersion = try_divide(
        sum_baseline((purchases - expected) ** 2), sum_baseline(expected)
    )
    return (
        _filter_active_hours(hourly_df)
        .withColumns(
            {
                f"day_{name}": F.sum(name).over(day_window)
                for name in ("purchases", "orders")
            }
        )
        .withColumn("ordinary", within_trim_bounds)
        .withColumn("ordinary", col("ordinary") | within_tolerance)
        .withColumn("expected", orders * ratio)
        .withColumn("dispersion", greatest(dispersion, 1 - ratio, lit(_MIN_DISPERSION)))
        .dropna(subset="expected")
    )


def _filter_active_hours(hourly_df: DataFrame) -> DataFrame:
    """Keep the hours from a segment's first order to its last; elsewhere the ratio is undefined."""
    order_hour = when(col("orders") > 0, col("hour"))
    segment_window = Window.partitionBy(*_SEGMENT_COLUMNS)
    is_active = col("hour").between(
        F.min(order_hour).over(segment_window), F.max(order_hour).over(segment_window)
    )
    return hourly_df.withColumn("inside", is_active).filter("inside")


def _detect_cusum_spans(hourly_df: DataFrame) -> DataFrame:
    """Run Page's CUSUM test. Each span runs from where the statistic turns positive to its peak."""
    changes = [
        struct(lit(direction).alias("direction"), lit(factor).alias("factor"))
        for direction, factor in _CHANGES.items()
    ]
    series_keys = [*_SEGMENT_COLUMNS, "direction"]
    running_window = Window.partitionBy(*series_keys).orderBy("hour")
    llr = col("purchases") * log("factor") - (col("factor") - 1) * col("expected")
    cusum_df = (
        hourly_df.select("*", inline(array(*changes)))
        .withColumn("summed", F.sum(llr).over(running_window))
        .withColumn(
            "height",
            col("summed") - least(F.min("summed").over(running_window), lit(0.0)),
        )
        .withColumn("climb", count_if(col("height") == 0).over(running_window))
        .filter(col("height") > 0)
        .withColumn(
            "peak",
            min_by("hour", struct(-col("height"), "hour")).over(
                Window.partitionBy(*series_keys, "climb")
            ),
        )
    )
    spans = (
        cusum_df.filter(col("hour") <= col("peak"))
        .groupBy(*series_keys, "climb")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            *[F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "expected")],
            F.max("dispersion").alias("dispersion"),
        )
    )
    # Floor the expected count at 0.5 to keep the logarithm finite for spans with no orders.
    observed = col("purchases")
    expected = greatest("expected", lit(0.5))
    score = (
        null_to_zero(observed * log(observed / expected)) - (observed - expected)
    ) / col("dispersion")
    return spans.withColumn("score", score)


def _explode_by_hour(spans: DataFrame, struct_col: str) -> DataFrame:
    exploded_hour = explode(sequence("first_hour", "last_hour"))
    return spans.select(
        struct("*").alias(struct_col), "direction", exploded_hour.alias("hour")
    )


def _drop_weaker_overlaps(spans: DataFrame) -> DataFrame:
    """Drop spans that overlap a higher-scoring span of the same direction in time and segment."""
    is_outscored = col("rival.score") > col("span.score")
    is_outscored |= (col("rival.score") == col("span.score")) & (
        col("rival") < col("span")
    )
    for segment_col in _SEGMENT_COLUMNS:
        is_outscored &= coalesce(
            col(f"rival.{segment_col}") == col(f"span.{segment_col}"), lit(True)
        )
    return (
        _explode_by_hour(spans, "span")
        .join(_explode_by_hour(spans, "rival"), ["direction", "hour"])
        .groupBy("span")
        .agg(bool_or(is_outscored).alias("explained"))
        .filter(~col("explained"))
        .select("span.*")
    )


def _with_cause(spans: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``likely_cause``, based on the segment and the collection log's hits during the span."""
    is_server_hit = col("feed") == rules.SERVER_FEED
    hit_conditions = {
        "browser_hits": col("feed") == rules.BROWSER_FEED,
        "server_hits": is_server_hit,
        "collected": is_server_hit & is_purchase_event(),
    }
    hourly_hits = hits.groupBy(_epoch_hour("received_at")).agg(
        *[count_if(condition).alias(name) for name, condition in hit_conditions.items()]
    )
    spans_with_hits = (
        _explode_by_hour(spans, "span")
        .join(hourly_hits, "hour", "left")
        .groupBy("span")
        .agg(*[total(name).alias(name) for name in hit_conditions])
        .select("span.*", *hit_conditions)
    )
    residual = col("purchases") - col("expected")
    cause = (
        when((residual > 0) & (col("repeats") >= residual / 2), "duplicate_fires")
        .when(residual > 0, "orders_missing_from_ledger")
        .when(col("browser_hits") > 2 * col("server_hits"), "server_feed_outage")
        .when(col("browser").isNotNull(), "browser_blocking")
        .when(col("stream_id").isNotNull(), "storefront_tag_outage")
        .when(col("collected") >= col("expected") + residual / 2, "export_loss")
        .otherwise("tag_outage")
    )
    return spans_with_hits.withColumn("likely_cause", cause)
