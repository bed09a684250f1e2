"""Read and write the event log as daily shards, one ``event_date=yyyyMMdd`` partition per day."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlens import schemas
from ledgerlens.sources.sinks import materialize


def parse_shard_date(date_str: str) -> date:
    """Validate and parse a ``yyyyMMdd`` date. The format matters as ranges compare as strings."""
    if len(date_str) != 8:
        raise ValueError(f"a shard date is written yyyyMMdd, not {date_str!r}")
    return datetime.strptime(date_str, "%Y%m%d").date()


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read all events at ``path`` with the declared schema."""
    return spark.read.schema(schemas.WEB_EVENTS).parquet(path)


def scan_events(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Read the event shards from ``start`` to ``end``, inclusive.

    Other partitions are pruned, and a missing shard contributes no rows. For an unpartitioned
    export, predicate pushdown skips row groups outside the range.
    """
    if parse_shard_date(start) > parse_shard_date(end):
        raise ValueError(f"the range {start} to {end} ends before it starts")
    return read_events(spark, path).filter(col("event_date").between(start, end))


def write_event_shards(events: DataFrame, path: str) -> None:
    """Write events partitioned by date. Exports arrive in date order, so no shuffle is needed.

    Files are sorted by event name so that scans for purchases can skip most Parquet pages.
    """
    sorted_events = events.sortWithinPartitions("event_date", "event_name")
    materialize(sorted_events, path, partition_by=["event_date"])
