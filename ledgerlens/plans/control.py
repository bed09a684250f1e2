"""Control runs that inject known faults into a ledger and check that they are detected."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import rules
from ledgerlens.operators import cleaning, faults
from ledgerlens.operators.balances import summarize_ledger
from ledgerlens.operators.reconcile import classify_integrity, reconcile
from ledgerlens.operators.staging import dedupe_purchases
from ledgerlens.plans import inputs
from ledgerlens.sources import csv_files
from ledgerlens.sources.sinks import materialize
from ledgerlens.sources.tables import read_table

_log = logging.getLogger(__name__)


def run_control_ledger(
    spark: SparkSession,
    export: str,
    out_dir: str,
    *,
    suppress: float = rules.SUPPRESSION_RATE,
    reverse: float = rules.REVERSAL_RATE,
    seed: int = rules.SEED,
    splittable: bool = False,
) -> DataFrame:
    """Build ``control_ledger_csv`` from a purchase CSV, injecting faults at the given rates.

    Summary statistics are logged and written to ``control_summary``. If any price is null,
    raises ``ValueError`` without writing the ledger.
    """
    purchases = run_export_cleaning(spark, export, splittable=splittable)
    ledger = faults.inject_faults(purchases, suppress, reverse, seed)
    summary = materialize(
        summarize_ledger(ledger), f"{out_dir}/control_summary"
    ).first()
    _log.info("control ledger: %s", summary.asDict())
    if summary.null_price_orders:
        raise ValueError(f"{summary.null_price_orders} control orders have no price")
    csv_files.write_ledger_csv(ledger, f"{out_dir}/control_ledger_csv")
    return ledger


def inject_faults(
    spark: SparkSession,
    data_dir: str,
    *,
    suppress: float = rules.SUPPRESSION_RATE,
    reverse: float = rules.REVERSAL_RATE,
    seed: int = rules.SEED,
) -> DataFrame:
    """Derive a shuffled control ledger from the archived purchase export."""
    return faults.inject_faults(
        clean_transactions(spark, data_dir), suppress, reverse, seed
    )


def control_run_detection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    suppress: float = rules.SUPPRESSION_RATE,
    reverse: float = rules.REVERSAL_RATE,
    seed: int = rules.SEED,
) -> DataFrame:
    """Reconcile tracked purchases against a derived control ledger and score fault detection.

    The data round-trips through CSV as in production: purchases are exported to CSV, and the
    ledger is read back from CSV.
    """
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    export_path = f"{out_dir}/purchases_csv"
    ledger_path = f"{out_dir}/control_ledger_csv"
    deduped_purchases = materialize(
        dedupe_purchases(inputs.load_purchases(spark, data_dir)),
        f"{out_dir}/kept_purchases",
    )
    csv_files.write_transactions_csv(deduped_purchases, export_path)

    # Do not trim IDs here: changing an ID would introduce an unintended fault.
    exported = cleaning.cast_transaction_columns(
        csv_files.read_transactions_csv(spark, export_path)
    )
    control_orders = faults.inject_faults(
        exported, suppress, reverse, seed, faults.find_unused_prefix(deduped_purchases)
    )
    csv_files.write_ledger_csv(control_orders, ledger_path)

    ledger = materialize(
        csv_files.read_ledger_csv(spark, ledger_path), f"{out_dir}/control_ledger"
    )
    classified = classify_integrity(reconcile(deduped_purchases, ledger))
    return faults.score_detection(
        ledger, materialize(classified, f"{out_dir}/control_classified")
    )


def run_export_cleaning(
    spark: SparkSession, export: str, *, splittable: bool = False
) -> DataFrame:
    """Read the purchase CSV at ``export``, drop rows without an ID and cast the columns.

    Set ``splittable`` to read a large file in parallel. The file must have no multiline fields.
    """
    return cleaning.clean_transactions(
        csv_files.read_transactions_csv(spark, export, splittable)
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows without an ID from the archived purchase export and cast the columns."""
    return cleaning.clean_transactions(read_table(spark, data_dir, "purchase_exports"))


def seeded_shuffle(
    spark: SparkSession, data_dir: str, *, seed: int = rules.SEED
) -> DataFrame:
    """Shuffle the exported purchases into a reproducible random order."""
    return faults.seeded_shuffle(clean_transactions(spark, data_dir), seed)


def impute_revenue(
    spark: SparkSession, data_dir: str, *, seed: int = rules.SEED
) -> DataFrame:
    """Impute a random amount for each exported purchase without positive revenue."""
    return faults.impute_revenue(clean_transactions(spark, data_dir), seed=seed)


def mark_reversals(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = rules.REVERSAL_RATE,
    seed: int = rules.SEED,
) -> DataFrame:
    """Mark an exact fraction of the exported purchases as voided or refunded."""
    return faults.mark_reversals(clean_transactions(spark, data_dir), rate, seed)


def derive_matched_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = rules.REVERSAL_RATE,
    seed: int = rules.SEED,
) -> DataFrame:
    """Generate a matching control order for each exported purchase."""
    orders = faults.derive_matched_orders(
        clean_transactions(spark, data_dir), rate, seed
    )
    return orders.drop(faults.ROW_KEY)


def bootstrap_unmatched_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = rules.SUPPRESSION_RATE,
    seed: int = rules.SEED,
) -> DataFrame:
    """Generate synthetic untracked orders with timestamps resampled from the real ledger."""
    orders = faults.bootstrap_unmatched_orders(
        inputs.load_ledger(spark, data_dir), rate, seed
    )
    return orders.drop(faults.ROW_KEY)


def combine_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = rules.SUPPRESSION_RATE,
    seed: int = rules.SEED,
) -> DataFrame:
    """Add synthetic untracked orders to the real ledger to test alerts on realistic data."""
    synthetic_orders = bootstrap_unmatched_orders(spark, data_dir, rate=rate, seed=seed)
    return faults.combine_orders(inputs.load_ledger(spark, data_dir), synthetic_orders)
