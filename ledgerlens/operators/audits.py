"""Data quality checks for the event exports: shards, parameters and intraday/daily consistency."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_format,
    dayofmonth,
    get,
    greatest,
    least,
    lit,
    month,
    posexplode,
    sort_array,
    timestamp_micros,
    unix_micros,
    year,
)

from ledgerlens import rules
from ledgerlens.functions.amounts import total
from ledgerlens.functions.labels import is_purchase_event
from ledgerlens.functions.params import (
    VALUE_FIELDS,
    param,
    has_any_duplicate_key,
    tracked_revenue,
)
from ledgerlens.functions.times import MICROS_PER_SECOND, utc_date


def audit_event_shards(events: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return daily counts that reveal missing shards, low volume and events in the wrong shard."""
    day_offsets = events.sparkSession.range(0, (last_day - first_day).days + 1, 1, 1)
    calendar_date = date_add(lit(first_day), col("id").cast("int"))
    date_spine = day_offsets.select(
        date_format(calendar_date, "yyyyMMdd").alias("event_date")
    )
    day = utc_date(timestamp_micros("event_timestamp"))
    date_key = year(day).cast("bigint") * 10_000 + month(day) * 100 + dayofmonth(day)
    shard_counts = events.groupBy("event_date").agg(
        count("*").alias("events"),
        count_if(is_purchase_event()).alias("purchase_events"),
        count_distinct("user_pseudo_id").alias("visitors"),
        count_if(date_key != col("event_date").try_cast("bigint")).alias(
            "off_day_events"
        ),
    )
    daily_counts = date_spine.join(shard_counts, "event_date", "left").fillna(0)
    return daily_counts.withColumn("missing", col("events") == 0)


def profile_param_slots(events: DataFrame) -> DataFrame:
    """Count populated value slots and duplicate keys per event name and parameter key."""
    # Sorting makes duplicate keys adjacent, so each entry is only compared with the previous two.
    entries = (
        events.select("event_name", sort_array("event_params").alias("sorted"))
        .select("event_name", "sorted", posexplode("sorted").alias("index", "entry"))
        .filter(col("entry").isNotNull())
    )

    def matches_previous_key(offset: int) -> Column:
        previous = get("sorted", col("index") - offset)
        return previous.isNotNull() & previous["key"].eqNullSafe(col("entry.key"))

    is_populated = {
        slot: col(f"entry.value.{slot}").isNotNull() for slot in VALUE_FIELDS
    }
    return entries.groupBy("event_name", col("entry.key").alias("param_key")).agg(
        count("*").alias("entries"),
        *[count_if(flag).alias(f"{slot}s") for slot, flag in is_populated.items()],
        count_if(~greatest(*is_populated.values())).alias("empty_values"),
        count_if(~matches_previous_key(1)).alias("events"),
        count_if(matches_previous_key(1) & ~matches_previous_key(2)).alias(
            "repeated_events"
        ),
    )


def compare_intraday_to_daily(daily: DataFrame, intraday: DataFrame) -> DataFrame:
    """Compare the intraday export with the final daily export, on the dates that both cover."""
    # The intraday export spans a few days; collect its date range first to prune the daily shards.
    min_date, max_date = intraday.agg(F.min("event_date"), F.max("event_date")).first()
    event_keys = [
        "event_date",
        "event_name",
        "event_timestamp",
        "stream_id",
        "user_pseudo_id",
    ]
    daily_in_range = daily.filter(
        col("event_date").between(lit(min_date), lit(max_date))
    )
    event_counts = (
        daily_in_range.select(*event_keys, lit(True).alias("is_daily"))
        .union(intraday.select(*event_keys, lit(False)))
        .groupBy(*event_keys)
        .agg(
            count_if("is_daily").alias("daily"),
            count_if(~col("is_daily")).alias("intraday"),
        )
    )
    in_daily = col("daily") > 0
    in_intraday = col("intraday") > 0
    summary = event_counts.groupBy("event_date", "event_name").agg(
        total("daily").alias("daily_rows"),
        total("intraday").alias("intraday_rows"),
        count_if(in_daily & in_intraday).alias("in_both"),
        count_if(~in_intraday).alias("daily_only"),
        count_if(~in_daily).alias("intraday_only"),
    )
    date_window = Window.partitionBy("event_date")
    min_row_count = least(
        F.sum("daily_rows").over(date_window), F.sum("intraday_rows").over(date_window)
    )
    return (
        summary.withColumn("covered", min_row_count > 0)
        .filter("covered")
        .drop("covered")
    )


def build_event_quality_checks(
    late_seconds: int = rules.MATCH_WINDOW_SECONDS,
) -> dict[str, Column]:
    """Return named quality checks for intraday events. Each is true when the event fails it."""
    delay_micros = unix_micros("exported_at") - col("event_timestamp")
    return {
        "missing_id": is_purchase_event() & param("transaction_id").isNull(),
        "missing_revenue": is_purchase_event() & tracked_revenue().isNull(),
        "repeated_key": has_any_duplicate_key(),
        "missing_visitor": col("user_pseudo_id").isNull(),
        "late": delay_micros > late_seconds * MICROS_PER_SECOND,
    }
