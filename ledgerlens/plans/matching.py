"""Jobs that tune purchase-to-order matching or apply fallback matching to unmatched records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import rules
from ledgerlens.operators import matching, timing
from ledgerlens.operators.staging import flatten_purchase_events
from ledgerlens.plans import inputs
from ledgerlens.sources.scratch import stash
from ledgerlens.sources.sinks import materialize
from ledgerlens.sources.tables import read_table


def estimate_clock_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the whole-hour offset that best aligns each stream's purchases with their orders."""
    return timing.estimate_clock_offset(
        *inputs.load_purchases_and_ledger(spark, data_dir, carry=["stream_id"])
    )


def reconcile_corrected_clocks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seconds: int = rules.MATCH_WINDOW_SECONDS,
) -> DataFrame:
    """Correct each stream's clock for time zone offsets, then reconcile within the match window.

    Overwrites ``clock_offsets`` with the applied offsets and ``reconciliation`` with the result.
    """
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    staged, ledger = inputs.load_purchases_and_ledger(
        spark, data_dir, carry=["stream_id"]
    )
    columns = ("transaction_id", "event_timestamp_utc", "ga4_revenue", "stream_id")
    purchases = stash(staged.select(*columns))
    estimates = timing.clock_offsets(purchases, ledger, seconds)
    offsets = materialize(estimates, f"{out_dir}/clock_offsets")
    reconciled = timing.reconcile_corrected(purchases, ledger, offsets, seconds)
    return materialize(reconciled, f"{out_dir}/reconciliation")


def match_window_sweep(
    spark: SparkSession, data_dir: str, *, windows: Sequence[int] = timing.SWEEP_WINDOWS
) -> DataFrame:
    """Count unmatched rows for each candidate match window size."""
    return timing.sweep_match_windows(
        *inputs.load_purchases_and_ledger(spark, data_dir), windows
    )


def rematch_normalized_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rematch unmatched IDs that differ only by padding, case or a leading hash sign."""
    return matching.rematch_normalized_ids(
        *inputs.load_purchases_and_ledger(spark, data_dir)
    )


def match_leftovers_by_time(
    spark: SparkSession, data_dir: str, *, seconds: int = rules.MATCH_WINDOW_SECONDS
) -> DataFrame:
    """Match purchases without a usable ID to untracked orders by amount and time window."""
    events = flatten_purchase_events(read_table(spark, data_dir, "web_events"))
    purchases = stash(
        events.select("transaction_id", "event_timestamp_utc", "ga4_revenue")
    )
    return matching.match_leftovers_by_time(
        purchases, inputs.load_ledger(spark, data_dir), seconds
    )
