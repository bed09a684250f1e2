"""Jobs that find the rows or transaction IDs affected by each failure mode."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import rules
from ledgerlens.operators import cases, detectors
from ledgerlens.operators.order_feed import get_valid_updates
from ledgerlens.operators.staging import stage_purchases
from ledgerlens.plans import inputs
from ledgerlens.sources.scratch import stash
from ledgerlens.sources.sinks import materialize
from ledgerlens.sources.tables import read_table

_PURCHASE_COLUMNS = ("transaction_id", "event_timestamp_utc", "ga4_revenue")


def suppressed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger orders that are missing from GA4."""
    return detectors.find_suppressed_orders(
        *inputs.load_purchases_and_ledger(spark, data_dir)
    )


def cross_domain_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases attributed to direct traffic despite having a paid referrer."""
    purchases, _, referrers = _load_inputs_with_referrers(spark, data_dir)
    dropoffs = detectors.find_cross_domain_dropoffs(purchases, referrers)
    return dropoffs.select(*_PURCHASE_COLUMNS, "page_referrer", "paid_source")


def phantom_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose order was voided, refunded or cancelled."""
    purchases, ledger = inputs.load_purchases_and_ledger(spark, data_dir)
    return detectors.find_phantom_purchases(
        stash(purchases.select(*_PURCHASE_COLUMNS, *rules.CAMPAIGN_TAGS)),
        ledger.drop("has_ga4_match"),
    )


def missing_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases with no campaign source."""
    unattributed = detectors.find_unattributed_purchases(
        inputs.load_purchases(spark, data_dir)
    )
    return unattributed.select(
        *_PURCHASE_COLUMNS, "session_source", *rules.CAMPAIGN_TAGS
    )


def duplicate_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction IDs whose purchase event fired more than once."""
    return detectors.duplicate_fires(inputs.load_purchases(spark, data_dir))


def duplicate_fire_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily duplicate purchases by cause: double fire or page reload."""
    return detectors.summarize_duplicate_fire_causes(
        inputs.load_purchases(spark, data_dir)
    )


def unreported_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reversed sales that are missing a GA4 refund event."""
    events = read_table(spark, data_dir, "web_events")
    return detectors.find_unreported_refunds(
        events, inputs.load_ledger(spark, data_dir)
    )


def sensor_ghosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan purchases, which have no matching ledger order."""
    purchases, ledger = inputs.load_purchases_and_ledger(spark, data_dir)
    return detectors.find_orphan_purchases(
        stash(purchases.select(*_PURCHASE_COLUMNS, "session_source", "utm_source")),
        ledger,
    )


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase-order pairs classified as verified whose amounts differ."""
    extra_params = detectors.FRACTIONAL_REVENUE_PARAM
    purchases, ledger = inputs.load_purchases_and_ledger(
        spark, data_dir, extra_params=extra_params
    )
    return detectors.find_amount_mismatches(
        stash(purchases.select("transaction_id", "ga4_revenue", *extra_params)), ledger
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate IDs that fan out in the reconciliation join, with the excess revenue."""
    return detectors.audit_join_fanout(
        *inputs.load_purchases_and_ledger(spark, data_dir)
    )


def transaction_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flagged transaction ID with all of its detected failures."""
    return detectors.build_transaction_findings(
        *_load_inputs_with_referrers(spark, data_dir)
    )


def risk_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank failure modes by risk and report how often each occurs."""
    return detectors.rank_risks(*_load_inputs_with_referrers(spark, data_dir))


def sample_discrepancies(
    spark: SparkSession, data_dir: str, *, size: int = 10, seed: int = rules.SEED
) -> DataFrame:
    """Return a reproducible sample of each day's discrepancies for manual review."""
    return detectors.sample_discrepancies(
        *inputs.load_purchases_and_ledger(spark, data_dir), size, seed
    )


def _load_inputs_with_referrers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    purchases_and_ledger = inputs.load_purchases_and_ledger(
        spark, data_dir, extra_params=detectors.REFERRER_PARAM
    )
    return *purchases_and_ledger, read_table(spark, data_dir, "paid_referrers")


def discrepancy_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``cases`` with each discrepancy's start time, duration and resolution."""
    intraday = stage_purchases(read_table(spark, data_dir, "intraday_events"))
    updates = get_valid_updates(
        read_table(spark, data_dir, "order_updates"), carry=["received_at"]
    )
    discrepancies = cases.build_discrepancy_cases(
        inputs.load_purchases(spark, data_dir).union(intraday), updates
    )
    return materialize(
        discrepancies, f"{inputs.resolve_output_dir(spark, out_dir)}/cases"
    )
