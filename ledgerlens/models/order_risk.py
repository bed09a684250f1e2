"""Score orders by their probability of being untracked or reversed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, struct, when

from ledgerlens import rules
from ledgerlens.functions.labels import is_reversed
from ledgerlens.models.regression import Features, fit_probability

# The price feature is log(price / _TYPICAL_PRICE), which keeps the fit well conditioned.
_TYPICAL_PRICE = 60


def predict_suppression_risk(
    training: DataFrame, orders: DataFrame, cutover: datetime = rules.CUTOVER
) -> DataFrame:
    """Add ``miss_probability``, trained on the shop's ``has_ga4_match`` flag.

    Tracker blocking depends on the browser and operating system, and the cutover to server-side
    collection affected some browsers more than others.
    """
    after_cutover = col("created_at_utc") >= cutover
    features = Features(
        {
            "browser": col("browser"),
            "system": col("operating_system"),
            "platform": struct("browser", "operating_system"),
            "after cutover": after_cutover,
            "browser by era": struct("browser", after_cutover),
        },
        measure=lit(0),
    )
    is_untracked = ~col("has_ga4_match")
    probability = fit_probability(
        training.dropna(subset="has_ga4_match"), is_untracked, features
    )
    return orders.withColumn("miss_probability", probability)


def predict_reversal_risk(training: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``reversal_probability``, predicted from payment gateway, guest checkout and price."""
    has_positive_price = col("total_price") > 0
    log_price = F.round(log(col("total_price") / _TYPICAL_PRICE), 1)
    features = Features(
        {
            "gateway": col("gateway"),
            "guest": col("customer_id").isNull(),
            "priced": has_positive_price,
        },
        measure=when(has_positive_price, log_price).otherwise(0),
    )
    probability = fit_probability(
        training.dropna(subset="financial_status"), is_reversed(), features
    )
    return orders.withColumn("reversal_probability", probability)
