"""Jobs that load, export and maintain the order ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerlens import schemas
from ledgerlens.operators import cleaning, order_feed
from ledgerlens.operators.stored import StoredLedger
from ledgerlens.plans import inputs
from ledgerlens.sources import csv_files
from ledgerlens.sources.scratch import stash
from ledgerlens.sources.sinks import append_new_rows, materialize
from ledgerlens.sources.tables import read_table

_LINE_KEY = ("file_name", "line_no")


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five ledger columns required for reconciliation."""
    return inputs.load_ledger(spark, data_dir)


def export_ledger_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ledger to ``ledger_csv`` and read it back. The round trip is lossless."""
    path = f"{inputs.resolve_output_dir(spark, out_dir)}/ledger_csv"
    csv_files.write_ledger_csv(inputs.load_ledger(spark, data_dir), path)
    return csv_files.read_ledger_csv(spark, path)


def run_ledger_load(spark: SparkSession, files: str, out_dir: str) -> DataFrame:
    """Load the CSVs at ``files`` into ``ledger``, routing malformed lines to ``quarantine``."""
    return _load_lines(csv_files.read_csv_lines(spark, files), out_dir)


def load_ledger_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load archived CSV lines into ``ledger``, routing malformed lines to ``quarantine``.

    Lines are keyed by file name and line number, so the load is idempotent.
    """
    lines = read_table(spark, data_dir, "ledger_csv_lines")
    return _load_lines(lines, inputs.resolve_output_dir(spark, out_dir))


def parse_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order update's raw creation time and, if parseable, its UTC timestamp."""
    updates = read_table(spark, data_dir, "order_updates").select(
        "update_id", "created_at"
    )
    return order_feed.parse_order_time(updates, "created_at")


def parse_order_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated, typed updates to ``updates`` and raw invalid ones to ``quarantine``."""
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    updates = read_table(spark, data_dir, "order_updates")
    validated = stash(order_feed.validate_updates(updates.distinct()))
    typed = order_feed.cast_updates(validated)
    is_valid = col("problem").isNull()
    materialize(typed.filter(is_valid).drop("problem"), f"{out_dir}/updates")
    materialize(
        validated.filter(~is_valid).select(*updates.columns, "problem"),
        f"{out_dir}/quarantine",
    )
    return typed


def upsert_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into ``ledger``, routing invalid updates to ``quarantine``."""
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    updates = read_table(spark, data_dir, "order_updates")
    append_new_rows(
        order_feed.get_invalid_updates(updates).distinct(),
        f"{out_dir}/quarantine",
        ["update_id"],
    )
    ledger = StoredLedger(spark, f"{out_dir}/ledger")
    ledger.start_from(inputs.load_ledger(spark, data_dir))
    ledger.apply(order_feed.get_valid_updates(updates))
    return ledger.read()


def order_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``status_history``, the order status history for point-in-time reporting."""
    history = order_feed.build_order_status_history(
        inputs.load_valid_updates(spark, data_dir)
    )
    return materialize(
        history, f"{inputs.resolve_output_dir(spark, out_dir)}/status_history"
    )


def reversal_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order reversal latency, which indicates how long revenue stays provisional."""
    return order_feed.compute_reversal_latency(
        inputs.load_valid_updates(spark, data_dir)
    )


def _load_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    parsed = stash(cleaning.parse_ledger_lines(lines))
    is_valid = col("problem").isNull()
    valid_rows = parsed.filter(is_valid).to(StructType.fromDDL(schemas.LOADED_LEDGER))
    invalid_rows = parsed.filter(~is_valid).select(*_LINE_KEY, "line_text", "problem")
    orders = append_new_rows(valid_rows, f"{out_dir}/ledger", _LINE_KEY)
    quarantined = append_new_rows(invalid_rows, f"{out_dir}/quarantine", _LINE_KEY)
    return orders.unionByName(quarantined.drop("line_text"), allowMissingColumns=True)
