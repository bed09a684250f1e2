"""Streaming jobs for the browser and server feeds.

These jobs deduplicate against a time-partitioned log instead of using a watermark, so hits are
delivered exactly once even if a file arrives weeks out of order.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from ledgerlens import rules
from ledgerlens.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_div,
    floor_time,
)
from ledgerlens.operators.hits import (
    DEFAULT_TARGETS,
    ForwardingTarget,
    assign_event_id,
    dedupe_hits,
    event_dedup_key,
    forward_events,
    route_by_consent,
)
from ledgerlens.sources.scratch import stash
from ledgerlens.sources.sinks import (
    materialize,
    read_with_matching_schema,
    overwrite_partitions,
)
from ledgerlens.streaming.arrivals import MicroBatchLog
from ledgerlens.streaming.runner import (
    StreamingJob,
    start_foreach_batch_query,
    create_upsert_table,
)

LATE_HOURS = 1

_QUARTER_HOUR = 15 * MICROS_PER_MINUTE


def collect_and_route(
    feeds: Sequence[DataFrame],
    out_dir: str,
    every: str | None = None,
    late_hours: int = LATE_HOURS,
) -> StreamingJob:
    """Write the first hit of each event to ``routed``, partitioned by allowed destination.

    Hits received more than ``late_hours`` after their event go to ``late_hits`` instead. If files
    arrive in ``received_at`` order, the result is independent of micro-batch boundaries.
    """
    hits = reduce(DataFrame.unionByName, feeds)
    is_late = _is_late_arrival(late_hours)
    arrival_log = MicroBatchLog(f"{out_dir}/arrivals", "clock")
    path = f"{out_dir}/routed"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_hits = stash(batch_df).withColumn("batch", lit(batch_id))
        overwrite_partitions(
            batch_hits.filter(is_late), f"{out_dir}/late_hits", ["batch"]
        )
        events = arrival_log.first_seen(
            stash(_deduplicate_hits(batch_hits.filter(~is_late))), "event", batch_id
        )
        routed = route_by_consent(events.drop("event", "clock"))
        overwrite_partitions(routed, path, ["destination", "batch"])

    query = start_foreach_batch_query(hits, process_batch, out_dir, "routed", every)
    return StreamingJob(
        [query],
        lambda: read_with_matching_schema(
            route_by_consent(assign_event_id(hits)), path
        ),
    )


def _deduplicate_hits(hits: DataFrame) -> DataFrame:
    """Keep the earliest hit per ``event``, adding a ``clock`` timestamp shared by its duplicates.

    ``clock`` is the event time, or the arrival time for hits without an event ID. Spark applies the
    rank filter before the shuffle, so heavily duplicated rows do not cause task skew.
    """
    event_time = when(col("event_id").isNotNull(), timestamp_micros("event_timestamp"))
    keyed_hits = assign_event_id(hits).withColumns(
        {
            "event": struct(*event_dedup_key()),
            "clock": coalesce(event_time, "received_at"),
        }
    )
    row_number = F.row_number().over(
        Window.partitionBy("event").orderBy("received_at", "hit_id")
    )
    return (
        keyed_hits.withColumn("place", row_number)
        .filter(col("place") == 1)
        .drop("place")
    )


def forward_server_hits(
    hits: DataFrame,
    out_dir: str,
    every: str | None = None,
    targets: Sequence[ForwardingTarget] = DEFAULT_TARGETS,
) -> StreamingJob:
    """Append each server hit exactly once to every target's partition of ``forwarded``."""
    server_hits = hits.filter(col("feed") == rules.SERVER_FEED)
    # Replayed hits keep their arrival time, so the lookup only needs the hours in the batch.
    arrival_log = MicroBatchLog(f"{out_dir}/arrivals", "received_at")
    path = f"{out_dir}/forwarded"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_hits = arrival_log.first_seen(
            stash(dedupe_hits(batch_df)), "hit_id", batch_id
        )
        forwarded = forward_events(new_hits, targets).withColumn("batch", lit(batch_id))
        overwrite_partitions(forwarded, path, ["target", "batch"])

    query = start_foreach_batch_query(
        server_hits, process_batch, out_dir, "forwarded", every
    )
    return StreamingJob(
        [query],
        lambda: read_with_matching_schema(forward_events(server_hits, targets), path),
    )


def monitor_server_feed(
    hits: DataFrame, out_dir: str, every: str | None = None
) -> StreamingJob:
    """Maintain the ``outages`` table, tolerating out-of-order and replayed hits.

    Each micro-batch recomputes counts only for the hours in which it has hits.
    """
    hits = hits.select("hit_id", "feed", "received_at")
    arrival_log = MicroBatchLog(f"{out_dir}/arrivals", "received_at")
    counts_table = create_upsert_table(
        _count_hits_per_quarter_hour(hits), f"{out_dir}/quarters", "quarter_start"
    )
    path = f"{out_dir}/outages"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_hits = stash(batch_df)
        counts_table.upsert(
            _count_hits_per_quarter_hour(
                batch_hits.union(
                    arrival_log.earlier_near(batch_hits, batch_id)
                ).distinct()
            )
        )
        arrival_log.append(batch_hits, batch_id)
        materialize(find_outage_intervals(counts_table.read()), path)

    query = start_foreach_batch_query(hits, process_batch, out_dir, "outages", every)
    return StreamingJob(
        [query],
        lambda: read_with_matching_schema(
            find_outage_intervals(counts_table.read()), path
        ),
    )


def _count_hits_per_quarter_hour(hits: DataFrame) -> DataFrame:
    return hits.groupBy(
        floor_time(col("received_at"), _QUARTER_HOUR).alias("quarter_start")
    ).agg(
        count_if(col("feed") == rules.BROWSER_FEED).alias("browser_hits"),
        count_if(col("feed") == rules.SERVER_FEED).alias("server_hits"),
    )


def find_outage_intervals(hit_counts: DataFrame) -> DataFrame:
    """Merge consecutive 15-minute windows where server hits are below half of browser hits.

    The input has at most 96 rows per day regardless of traffic, so a global sort is safe.
    """
    window_index = floor_div(unix_micros("quarter_start"), _QUARTER_HOUR)
    flagged = hit_counts.withColumn(
        "degraded", col("browser_hits") > 2 * col("server_hits")
    )
    interval_id = window_index - F.row_number().over(
        Window.partitionBy("degraded").orderBy("quarter_start")
    )
    return (
        flagged.withColumn("spell", interval_id)
        .filter("degraded")
        .groupBy("degraded", "spell")
        .agg(
            F.min("quarter_start").alias("outage_start"),
            timestamp_micros((F.max(window_index) + 1) * _QUARTER_HOUR).alias(
                "outage_end"
            ),
            F.sum("browser_hits").alias("browser_hits"),
            F.sum("server_hits").alias("server_hits"),
        )
        .drop("degraded", "spell")
    )


def _is_late_arrival(late_hours: int) -> Column:
    delay_micros = unix_micros("received_at") - col("event_timestamp")
    return coalesce(delay_micros > late_hours * MICROS_PER_HOUR, lit(False))
