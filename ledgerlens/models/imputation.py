"""Impute missing revenue and campaign source for purchases."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    min_by,
    struct,
    when,
)

from ledgerlens.functions.text import url_host
from ledgerlens.models.regression import Features, fit_mean
from ledgerlens.operators.faults import IMPUTED_PRICE_RANGE
from ledgerlens.operators.skew import skew_lookup_join
from ledgerlens.sources.scratch import materialize_with_counts

BASKET_PARAMS = {
    "item_count": ("item_count", "int_value"),
    "item_category": ("item_category", "string_value"),
}

# Back-off levels, from most to least informative: the context columns, and the minimum number of
# training purchases a context needs before its most frequent source is used.
_SOURCE_CONTEXTS = (
    (("session_source", "session_medium", "referrer_host"), 5),
    (("session_source",), 1),
    (("referrer_host",), 1),
)


def estimate_revenue(training_df: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add ``estimated_revenue`` from the basket's category and size.

    The model is fitted on the log of the positive training revenues, which makes the estimate
    robust to outliers. With no training rows, it falls back to the midpoint of the price range.
    """
    has_item_count = col("item_count") > 0
    features = Features(
        {"category": col("item_category"), "counted": has_item_count},
        measure=when(has_item_count, F.round(log("item_count"), 2)).otherwise(0),
    )
    prediction = fit_mean(
        training_df.filter(col("ga4_revenue") > 0), log("ga4_revenue"), features
    )
    log_revenue = coalesce(prediction, lit(math.log(sum(IMPUTED_PRICE_RANGE) / 2)))
    clamped_to_bigint = least(greatest(log_revenue, lit(0.0)), lit(math.log(2**63)))
    return purchases.withColumn("estimated_revenue", exp(clamped_to_bigint))


def predict_source(training_df: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add ``predicted_source``: the most frequent ``utm_source`` among similar training purchases.

    This is a count-based back-off model, so it supports any number of sources and contexts. It
    falls back from the full context to partial contexts, and finally to the global mode.
    """
    referrer_host = url_host(col("page_referrer"))
    full_context_cols, _ = _SOURCE_CONTEXTS[0]
    counts_df, stats = materialize_with_counts(
        training_df.withColumn("referrer_host", referrer_host)
        .groupBy(*full_context_cols, "utm_source")
        .count()
    )
    top_source = min_by("utm_source", struct(-col("votes"), "utm_source"))
    votes = F.sum("count").alias("votes")

    scored_df = purchases.withColumn("referrer_host", referrer_host)
    prediction_cols = []
    for level, (context_cols, min_support) in enumerate(_SOURCE_CONTEXTS):
        # Wrap the context in a struct so the join key is null-safe.
        context = struct(*context_cols)
        prediction_cols.append(f"guess_{level}")
        lookup_df = (
            counts_df.groupBy(context.alias("context"), "utm_source")
            .agg(votes)
            .groupBy("context")
            .agg(
                when(F.sum("votes") >= min_support, top_source).alias(
                    prediction_cols[-1]
                )
            )
        )
        scored_df = skew_lookup_join(
            scored_df.withColumn("context", context),
            lookup_df,
            ["context"],
            fact_count=stats["rows"],
        )
    global_mode = counts_df.groupBy("utm_source").agg(votes).agg(top_source).first()[0]
    return scored_df.select(
        *purchases.columns,
        coalesce(*prediction_cols, lit(global_mode)).alias("predicted_source"),
    )
