"""Model training and scoring jobs."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, when

from ledgerlens import rules
from ledgerlens.functions.amounts import finite_or_null, null_to_zero
from ledgerlens.functions.labels import is_tagged
from ledgerlens.functions.times import utc_date
from ledgerlens.models import imputation, incidents, linkage, order_risk
from ledgerlens.operators.detectors import FRACTIONAL_REVENUE_PARAM, REFERRER_PARAM
from ledgerlens.plans import inputs
from ledgerlens.sources.scratch import stash
from ledgerlens.sources.tables import read_table

TRAINING_CUTOFF = datetime(2021, 1, 25, tzinfo=timezone.utc)


def suppression_risk_model(
    spark: SparkSession, data_dir: str, *, hold_out_every: int = 5
) -> DataFrame:
    """Predict each holdout order's probability of being untracked, training on the other orders.

    An order is held out if its UTC day of the month is a multiple of ``hold_out_every``.
    """
    orders = read_table(spark, data_dir, "ledger_orders")
    is_holdout = dayofmonth(utc_date("created_at_utc")) % hold_out_every == 0
    scored = order_risk.predict_suppression_risk(
        orders.filter(~is_holdout), orders.filter(is_holdout)
    )
    return scored.select(
        "order_id", "created_at_utc", "browser", "has_ga4_match", "miss_probability"
    )


def reversal_risk_model(
    spark: SparkSession, data_dir: str, *, train_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on orders before ``train_until`` and predict reversal probability for newer ones."""
    orders = read_table(spark, data_dir, "ledger_orders")
    is_holdout = col("created_at_utc") >= train_until
    scored = order_risk.predict_reversal_risk(
        orders.filter(~is_holdout), orders.filter(is_holdout)
    )
    return scored.select(
        "order_id",
        "created_at_utc",
        "gateway",
        "financial_status",
        "reversal_probability",
    )


def missing_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or non-positive purchase revenue from basket features.

    Many of these purchases have their actual amount in ``fractional_revenue``. It is not used by
    the model, and is returned as ``held_out_value`` so the estimates can be evaluated.
    """
    basket_params = imputation.BASKET_PARAMS
    staged = inputs.load_purchases(
        spark, data_dir, extra_params={**basket_params, **FRACTIONAL_REVENUE_PARAM}
    )
    fractional_revenue = finite_or_null(col("fractional_revenue"))
    held_out_value = when(fractional_revenue > 0, fractional_revenue).alias(
        "held_out_value"
    )
    purchases = stash(
        staged.select(
            "transaction_id",
            "event_timestamp_utc",
            *basket_params,
            held_out_value,
            "ga4_revenue",
        )
    )
    missing_revenue = purchases.filter(null_to_zero("ga4_revenue") <= 0).drop(
        "ga4_revenue"
    )
    return imputation.estimate_revenue(purchases, missing_revenue)


def missing_source_model(
    spark: SparkSession, data_dir: str, *, train_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on older tagged purchases to predict the campaign source of untagged or newer ones."""
    output_columns = (
        "transaction_id",
        "event_timestamp_utc",
        "session_source",
        "utm_source",
    )
    staged = inputs.load_purchases(spark, data_dir, extra_params=REFERRER_PARAM)
    purchases = stash(staged.select(*output_columns, "session_medium", "page_referrer"))
    is_training = is_tagged(col("utm_source")) & (
        col("event_timestamp_utc") < train_until
    )
    scored = imputation.predict_source(
        purchases.filter(is_training), purchases.filter(~is_training)
    )
    return scored.select(*output_columns, "predicted_source")


def tracking_incident_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    cutover: datetime = rules.CUTOVER,
    min_score: float = incidents.MIN_SCORE,
) -> DataFrame:
    """Detect periods with an anomalous purchase-to-order ratio and report the likely cause."""
    staged = inputs.load_purchases(
        spark, data_dir, carry=["device.browser", "stream_id"]
    )
    return incidents.detect_incidents(
        stash(
            staged.select(
                "transaction_id", "event_timestamp_utc", "browser", "stream_id"
            )
        ),
        read_table(spark, data_dir, "ledger_orders"),
        read_table(spark, data_dir, "tag_hits"),
        cutover,
        min_score,
    )


def probabilistic_order_linkage(
    spark: SparkSession,
    data_dir: str,
    *,
    min_probability: float = linkage.MIN_PROBABILITY,
) -> DataFrame:
    """Link purchases and orders missed by rule-based matching, using learned match weights."""
    return linkage.link_unmatched_records(
        read_table(spark, data_dir, "web_events"),
        read_table(spark, data_dir, "ledger_orders"),
        min_probability,
    )
