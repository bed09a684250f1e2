"""Shared helpers for loading job inputs and resolving the output directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import order_feed, staging
from ledgerlens.sources.scratch import new_scratch_path
from ledgerlens.sources.tables import read_ledger, read_table, table_path


def load_purchases(spark: SparkSession, data_dir: str, **staging_options) -> DataFrame:
    """Load and stage all purchases from the event log, with no date filter."""
    return staging.stage_purchases(
        read_table(spark, data_dir, "web_events"), **staging_options
    )


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five ledger columns from ``ledger_orders``."""
    return read_ledger(spark, table_path(data_dir, "ledger_orders"))


def load_purchases_and_ledger(
    spark: SparkSession, data_dir: str, **staging_options
) -> tuple[DataFrame, DataFrame]:
    """Return the results of :func:`load_purchases` and :func:`load_ledger`."""
    return load_purchases(spark, data_dir, **staging_options), load_ledger(
        spark, data_dir
    )


def load_valid_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid updates from the order change feed."""
    return order_feed.get_valid_updates(read_table(spark, data_dir, "order_updates"))


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if provided, otherwise a new scratch path."""
    return str(out_dir) if out_dir else new_scratch_path(spark)
