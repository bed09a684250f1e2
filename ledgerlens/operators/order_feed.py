"""Parse and validate the shop's change feed, and derive each order's state and history.

Messages are ordered by ``updated_at_utc``, then ``update_id``, never by arrival time.
"""

from datetime import datetime

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    raise_error,
    struct,
    when,
)

from ledgerlens import rules
from ledgerlens.functions.amounts import parse_price, total
from ledgerlens.functions.labels import is_reversed
from ledgerlens.functions.times import parse_iso_time, seconds_between
from ledgerlens.operators.ordered import BlockedWindow, sort_into_blocks
from ledgerlens.operators.skew import skew_lookup_join
from ledgerlens.sources.scratch import stash

UPDATE_COLUMNS = (
    "update_id",
    "order_id",
    "total_price",
    "financial_status",
    "created_at_utc",
    "updated_at_utc",
)


def parse_order_time(
    messages: DataFrame, column: str, strict: bool = False
) -> DataFrame:
    """Parse ISO 8601 text into ``<column>_utc``. Malformed text is null or raises if ``strict``."""
    text = col(column)
    timestamp = parse_iso_time(text)
    if strict:
        parse_error = raise_error(concat(lit(f"malformed {column}: "), text))
        timestamp = coalesce(timestamp, when(text.isNotNull(), parse_error))
    return messages.withColumn(f"{column}_utc", timestamp)


def validate_updates(messages: DataFrame) -> DataFrame:
    """Parse both timestamps and set ``problem`` to each message's first invalid field, if any."""
    parsed = parse_order_time(parse_order_time(messages, "created_at"), "updated_at")
    invalid_field = (
        when(col("order_id").isNull(), "order_id")
        .when(col("created_at_utc").isNull(), "created_at")
        .when(col("updated_at_utc").isNull(), "updated_at")
    )
    return parsed.withColumn("problem", invalid_field)


def cast_updates(validated: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse prices (null if malformed) and select ``UPDATE_COLUMNS``, ``carry`` and ``problem``."""
    parsed = validated.withColumn("total_price", parse_price(col("total_price")))
    return parsed.select(*UPDATE_COLUMNS, *carry, "problem")


def get_valid_updates(messages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the valid, typed messages with their ``carry`` columns. Does not deduplicate."""
    typed = cast_updates(validate_updates(messages), carry)
    return typed.filter(col("problem").isNull()).drop("problem")


def get_invalid_updates(messages: DataFrame) -> DataFrame:
    """Return the raw messages that fail validation, with their ``problem``."""
    return (
        validate_updates(messages)
        .dropna(subset="problem")
        .select(*messages.columns, "problem")
    )


def update_sort_key() -> Column:
    """Return the sort key for an order's messages."""
    return struct("updated_at_utc", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each order."""
    state_cols = [name for name in UPDATE_COLUMNS if name != "order_id"]
    latest = updates.groupBy("order_id").agg(
        max_by(struct(*state_cols), update_sort_key()).alias("latest")
    )
    return latest.select("order_id", "latest.*")


def build_current_ledger(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each order's latest valid update into the snapshot, replacing its existing rows."""
    columns = ("order_id", "total_price", "financial_status", "created_at_utc")
    latest = stash(get_latest_updates(updates).select(*columns))
    unchanged = skew_lookup_join(
        snapshot, latest.select("order_id"), ["order_id"], "left_anti"
    )
    return unchanged.unionByName(latest, allowMissingColumns=True)


def build_order_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from valid updates: one row per order and run of equal status.

    Runs are detected within sorted blocks and merged across block boundaries, so an order id with
    many messages is distributed over multiple tasks.
    """
    messages = updates.select(
        "order_id", "updated_at_utc", "update_id", "financial_status"
    )
    blocks = sort_into_blocks(
        messages.distinct(), ["order_id", "updated_at_utc", "update_id"]
    )
    block_window = Window.partitionBy("order_id", "_block").orderBy("_index")
    # Wrap the status in a struct to distinguish a null status from a missing previous row.
    status = struct("financial_status")
    is_run_start = ~status.eqNullSafe(lag(status).over(block_window))
    partial_runs = (
        blocks.withColumn("piece", count_if(is_run_start).over(block_window))
        .groupBy("order_id", "_block", "piece", "financial_status")
        .agg(F.min("updated_at_utc").alias("start"), count("*").alias("updates"))
    )
    next_run_start = lead("start").over(
        Window.partitionBy("order_id", "_block").orderBy("piece")
    )
    versioned = partial_runs.join(
        _compute_block_boundaries(partial_runs), ["order_id", "_block"]
    ).withColumns(
        {
            "version": col("runs_before") + col("piece"),
            "end": coalesce(next_run_start, "next_block_start"),
        }
    )
    return versioned.groupBy("order_id", "version", "financial_status").agg(
        F.min("start").alias("valid_from"),
        max_by("end", "_block").alias("valid_to"),
        F.sum("updates").alias("updates"),
    )


def _compute_block_boundaries(partial_runs: DataFrame) -> DataFrame:
    """Per order and block, return the count of runs already ended and the next block's start."""
    status = struct("financial_status")
    summaries = partial_runs.groupBy("order_id", "_block").agg(
        count("*").alias("pieces"),
        F.min("start").alias("start"),
        min_by(status, "piece").alias("opens_with"),
        max_by(status, "piece").alias("closes_with"),
    )
    cross_block_window = Window.partitionBy("order_id").orderBy("_block")
    continues_run = col("opens_with").eqNullSafe(
        lag("closes_with").over(cross_block_window)
    )
    cumulative_runs = F.sum(col("pieces") - continues_run.cast("int")).over(
        cross_block_window
    )
    return summaries.select(
        "order_id",
        "_block",
        (cumulative_runs - col("pieces")).alias("runs_before"),
        lead("start").over(cross_block_window).alias("next_block_start"),
    )


def get_status_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the history row in effect at ``as_of`` for each order."""
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of)
    return history.filter((col("valid_from") <= as_of) & not_expired)


def compute_reversal_latency(
    updates: DataFrame, seconds: int = rules.MATCH_WINDOW_SECONDS
) -> DataFrame:
    """Summarize the delay from order creation to first reversal per status, with exact quantiles.

    Quantiles are derived from cumulative counts over distinct delays to avoid sorting whole groups.
    """
    delay = seconds_between("created_at_utc", "updated_at_utc").alias("delay")
    delay_counts = (
        updates.filter(is_reversed())
        .groupBy("order_id")
        .agg(
            min_by(struct("financial_status", delay), update_sort_key()).alias("first")
        )
        .groupBy("first.financial_status", "first.delay")
        .count()
    )
    status_counts = delay_counts.groupBy("financial_status").agg(
        F.sum("count").alias("order_count")
    )
    delay_window = BlockedWindow(["financial_status"], col("delay"), block_width=3600)
    cumulative_counts = delay_window.sums(delay_counts, at_or_below=col("count"))

    def percentile(pct: int) -> Column:
        meets_threshold = col("at_or_below") * 100 >= col("order_count") * pct
        return F.min(when(meets_threshold, col("delay")))

    # Safe to broadcast: there is only one row per reversed status.
    return (
        cumulative_counts.join(broadcast(status_counts), "financial_status")
        .groupBy("financial_status", "order_count")
        .agg(
            total("count", col("delay") <= seconds).alias("within_window"),
            percentile(50).alias("median_seconds"),
            percentile(90).alias("p90_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )
