"""Approximate checks that are cheap enough to run between full reconciliations."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import sketches
from ledgerlens.plans import inputs
from ledgerlens.sources.scratch import stash
from ledgerlens.sources.sinks import materialize
from ledgerlens.sources.tables import read_table


def approx_channel_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``reach_sketches`` and estimate daily and overall distinct visitors per source."""
    daily_sketches = sketches.build_daily_reach_sketches(
        read_table(spark, data_dir, "web_events")
    )
    stored_sketches = materialize(
        daily_sketches, f"{inputs.resolve_output_dir(spark, out_dir)}/reach_sketches"
    )
    return sketches.estimate_channel_reach(stored_sketches)


def approx_id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many IDs appear in both GA4 and the ledger, and how many in only one."""
    return sketches.estimate_id_overlap(
        *inputs.load_purchases_and_ledger(spark, data_dir)
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Detect hot keys (placeholder transaction IDs, shared visitor IDs) by their share of rows."""
    return sketches.estimate_hot_keys(read_table(spark, data_dir, "web_events"), share)


def approx_match_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-stream quantiles of the lag between purchases and their orders."""
    purchases, ledger = inputs.load_purchases_and_ledger(
        spark, data_dir, carry=["stream_id"]
    )
    purchase_times = stash(
        purchases.select("transaction_id", "stream_id", "event_timestamp_utc")
    )
    return sketches.estimate_match_lag_quantiles(purchase_times, ledger)
