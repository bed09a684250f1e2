"""Streaming jobs for the intraday event export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from ledgerlens.functions.labels import is_purchase_event
from ledgerlens.functions.times import MICROS_PER_HOUR, floor_time
from ledgerlens.operators.audits import build_event_quality_checks
from ledgerlens.operators.staging import stage_purchases
from ledgerlens.sources.scratch import stash
from ledgerlens.sources.sinks import create_empty_df, read_with_matching_schema
from ledgerlens.streaming.arrivals import MicroBatchLog
from ledgerlens.streaming.runner import (
    StreamingJob,
    start_append_query,
    start_foreach_batch_query,
    make_aggregation_handler,
    create_upsert_table,
    make_upsert_handler,
)

_FIRE_COUNTS_SCHEMA = """transaction_id string, fire_count bigint, distinct_times bigint,
    first_fire_at timestamp, last_fire_at timestamp"""


def stream_purchases(
    events: DataFrame, out_dir: str, every: str | None = None
) -> StreamingJob:
    """Append incoming purchases to ``purchases``, using the same staging logic as the batch job."""
    purchases = stage_purchases(events)
    query = start_append_query(purchases, out_dir, "purchases", every)
    return StreamingJob(
        [query], lambda: read_with_matching_schema(purchases, f"{out_dir}/purchases")
    )


def validate_events(
    events: DataFrame, out_dir: str, every: str | None = None
) -> StreamingJob:
    """Maintain ``hourly_faults`` and copy invalid events and their failed checks to ``quarantine``.

    State is only one row per hour, so no watermark is needed and late rows are never dropped.
    """
    checks = build_event_quality_checks()
    failed_checks = array_compact(
        array(*[when(failed, name) for name, failed in checks.items()])
    )
    quarantined = events.filter(greatest(*checks.values())).withColumn(
        "faults", failed_checks
    )
    hourly_counts = (
        events.withColumns(checks)
        .groupBy(floor_time(col("exported_at"), MICROS_PER_HOUR).alias("hour_start"))
        .agg(
            count("*").alias("events"),
            count_if(is_purchase_event()).alias("purchase_events"),
            *[count_if(name).alias(name) for name in checks],
            count_if(greatest(*checks)).alias("faulty"),
        )
    )
    table = create_upsert_table(hourly_counts, f"{out_dir}/hourly_faults", "hour_start")
    queries = [
        start_append_query(quarantined, out_dir, "quarantine", every),
        start_foreach_batch_query(
            hourly_counts, make_upsert_handler(table), out_dir, "hourly_faults", every
        ),
    ]
    return StreamingJob(queries, table.read)


def flag_duplicate_fires(
    events: DataFrame, out_dir: str, every: str | None = None
) -> StreamingJob:
    """Upsert transaction IDs with more than one purchase event into ``duplicate_fires``.

    Events count no matter how late they arrive, so the ``fires`` table retains counts for all IDs.
    A time-partitioned log tracks which timestamps have already been seen for each ID.
    """
    key_columns = ["transaction_id", "event_timestamp_utc"]
    arrival_log = MicroBatchLog(f"{out_dir}/arrivals", "event_timestamp_utc")
    counts_table, duplicates_table = (
        create_upsert_table(
            create_empty_df(events.sparkSession, _FIRE_COUNTS_SCHEMA),
            f"{out_dir}/{name}",
            "transaction_id",
        )
        for name in ("fires", "duplicate_fires")
    )

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_counts = stash(batch_df.groupBy(*key_columns).count())
        seen_keys = arrival_log.earlier_near(
            batch_counts.select(*key_columns), batch_id
        ).distinct()
        arrival_log.append(batch_counts.select(*key_columns), batch_id)
        return (
            batch_counts.join(
                seen_keys.withColumn("known", lit(True)), key_columns, "left"
            )
            .groupBy("transaction_id")
            .agg(
                F.sum("count").alias("fire_count"),
                count_if(col("known").isNull()).alias("distinct_times"),
                F.min("event_timestamp_utc").alias("first_fire_at"),
                F.max("event_timestamp_utc").alias("last_fire_at"),
            )
        )

    merge_aggregates = {
        "fire_count": F.sum("fire_count"),
        "distinct_times": F.sum("distinct_times"),
        "first_fire_at": F.min("first_fire_at"),
        "last_fire_at": F.max("last_fire_at"),
    }
    handler = make_aggregation_handler(
        counts_table,
        aggregate_batch,
        merge_aggregates,
        lambda df: duplicates_table.upsert(df.filter(col("fire_count") > 1)),
    )
    purchases = stage_purchases(events).select(*key_columns)
    query = start_foreach_batch_query(
        purchases, handler, out_dir, "duplicate_fires", every
    )
    return StreamingJob([query], duplicates_table.read)
