"""Staging and data quality jobs that use only the event export."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlens import rules
from ledgerlens.operators import audits, staging
from ledgerlens.operators.stored import DatePartitionedPurchases
from ledgerlens.plans import inputs
from ledgerlens.sources import shards
from ledgerlens.sources.sinks import materialize
from ledgerlens.sources.tables import read_table, table_path

_log = logging.getLogger(__name__)

_EVENT_COLUMNS = ("event_date", "event_timestamp", "event_name", "user_pseudo_id")

_COMMON_PARAMS = {
    "page_location": ("page_location", "string_value"),
    "page_referrer": ("page_referrer", "string_value"),
    "transaction_id": ("transaction_id", "string_value"),
    "utm_source": ("utm_source", "string_value"),
    "session_id": ("session_id", "int_value"),
    "value_int": ("value", "int_value"),
    "value_double": ("value", "double_value"),
}


def run_staging(
    spark: SparkSession,
    events: str,
    out_dir: str,
    *,
    start: str = rules.PERIOD_START,
    end: str = rules.PERIOD_END,
) -> DataFrame:
    """Overwrite ``purchases`` from the daily shards at ``events`` for the given date range.

    Staging uses the first entry of a duplicate parameter key and records such keys in an extra
    stored column. Affected purchases are also written to ``repeated_keys`` and their count logged.
    """
    duplicate_keys = staging.duplicate_param_keys(staging.PURCHASE_PARAMS).alias(
        "repeated_keys"
    )
    staged = staging.stage_purchases(
        shards.scan_events(spark, events, start, end), carry=[duplicate_keys]
    )
    purchases = materialize(staged, f"{out_dir}/purchases")
    observation = Observation()
    flagged = purchases.filter(col("repeated_keys") != "").observe(
        observation, F.count("*").alias("rows")
    )
    materialize(flagged, f"{out_dir}/repeated_keys")
    if count := observation.get["rows"]:
        _log.warning("%d purchases repeat a key; see %s/repeated_keys", count, out_dir)
    return purchases.select(*staging.PURCHASE_COLUMNS)


def stage_purchases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: str = rules.PERIOD_START,
    end: str = rules.PERIOD_END,
) -> DataFrame:
    """Flatten purchases from the daily shards in a date range into a staging table."""
    events_path = table_path(data_dir, "web_events")
    return run_staging(
        spark,
        events_path,
        inputs.resolve_output_dir(spark, out_dir),
        start=start,
        end=end,
    )


def scan_events(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = rules.PERIOD_START,
    end: str = rules.PERIOD_END,
) -> DataFrame:
    """Return events in a date range with their visitor, stream and traffic source."""
    events = shards.scan_events(spark, table_path(data_dir, "web_events"), start, end)
    return events.select(*_EVENT_COLUMNS, "stream_id", "traffic_source.*")


def audit_event_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = rules.PERIOD_START,
    end: str = "20210203",
) -> DataFrame:
    """Check each date in a range for a missing shard, low volume or events from other dates."""
    events = shards.scan_events(spark, table_path(data_dir, "web_events"), start, end)
    return audits.audit_event_shards(
        events, shards.parse_shard_date(start), shards.parse_shard_date(end)
    )


def extract_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract common event parameters into typed columns."""
    events = staging.extract_params(
        read_table(spark, data_dir, "web_events"), _COMMON_PARAMS
    )
    has_duplicate_key = (staging.duplicate_param_keys(_COMMON_PARAMS) != "").alias(
        "repeated_key"
    )
    return events.select(*_EVENT_COLUMNS, *_COMMON_PARAMS, has_duplicate_key)


def normalize_event_time(
    spark: SparkSession,
    data_dir: str,
    *,
    offset_hours: int = 4,
    zone: str = "America/Toronto",
) -> DataFrame:
    """Interpret each event timestamp as UTC, with a fixed offset and as local time in ``zone``."""
    events = read_table(spark, data_dir, "web_events")
    return (
        events.select("stream_id", "event_name", "event_timestamp")
        .transform(staging.normalize_event_time, into="plain_utc")
        .transform(
            staging.normalize_event_time, offset_hours=offset_hours, into="shifted_utc"
        )
        .transform(staging.normalize_event_time, zone=zone, into="zoned_utc")
    )


def dedupe_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the earliest purchase per transaction ID to deduplicate reloads and double fires."""
    return staging.dedupe_purchases(inputs.load_purchases(spark, data_dir))


def param_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count value field usage per parameter to identify values that staging reads as null."""
    return audits.profile_param_slots(read_table(spark, data_dir, "web_events"))


def intraday_daily_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events present in both the intraday and daily exports, and those in only one."""
    return audits.compare_intraday_to_daily(
        read_table(spark, data_dir, "web_events"),
        read_table(spark, data_dir, "intraday_events"),
    )


def merge_intraday_purchases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge purchases into one table, using intraday rows for dates without a daily shard."""
    table = DatePartitionedPurchases(spark, inputs.resolve_output_dir(spark, out_dir))
    table.load_intraday(read_table(spark, data_dir, "intraday_events"))
    table.load_daily(read_table(spark, data_dir, "web_events"))
    return table.read()
