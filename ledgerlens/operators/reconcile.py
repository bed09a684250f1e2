"""Row-level reconciliation: join purchases to orders and classify each resulting row.

Nothing is deduplicated: an id with m purchases and n orders yields m × n rows. Reports that only
need aggregates use :mod:`ledgerlens.operators.totals`, which avoids materializing these rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    unix_micros,
    when,
)

from ledgerlens import rules
from ledgerlens.functions.amounts import MONEY_TYPE, null_to_zero
from ledgerlens.functions.labels import failure_mode, integrity_status, is_reversed
from ledgerlens.functions.times import (
    floor_div,
    micros_between,
    seconds_between,
    window_bound_micros,
)
from ledgerlens.operators.skew import find_skewed_keys, skew_lookup_join, skew_join

RECONCILED_COLUMNS = (
    "ga4_transaction_id",
    "shopify_order_id",
    "event_timestamp_utc",
    "shopify_created_at_utc",
    "ga4_revenue",
    "shopify_total_price",
    "session_source",
    "session_medium",
    *rules.CAMPAIGN_TAGS,
    "financial_status",
    "has_ga4_match",
    "join_bucket",
)

CLASSIFIED_COLUMNS = (
    "ga4_transaction_id",
    "shopify_order_id",
    "ga4_event_timestamp_utc",
    "shopify_timestamp",
    "ga4_revenue",
    "shopify_revenue",
    "revenue_delta",
    "financial_status",
    "has_ga4_match",
    "join_bucket",
    "session_source",
    "session_medium",
    *rules.CAMPAIGN_TAGS,
    "integrity_status",
)

_PURCHASE_ID = "ga4_transaction_id"
_PURCHASE_TIME = "event_timestamp_utc"
_ORDER_ID = "shopify_order_id"
_ORDER_TIME = "shopify_created_at_utc"


def reconcile(
    purchases: DataFrame,
    ledger: DataFrame,
    left_key: str = "transaction_id",
    right_key: str = "order_id",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Full outer join purchases and orders on exact id equality.

    Returns the ``RECONCILED_COLUMNS`` available from the inputs, then the ``carry`` columns of
    either side. Null ids never match. Ids are counted first, so pass materialized purchases.
    """
    purchase_df, order_df = _prepare_join_inputs(
        purchases, ledger, left_key, right_key, carry
    )
    joined = skew_join(
        purchase_df, order_df, [_PURCHASE_ID], [_ORDER_ID], keep_unpaired=True
    )
    return _reorder_columns(label_join_bucket(joined), RECONCILED_COLUMNS)


def reconcile_within(
    purchases: DataFrame,
    ledger: DataFrame,
    seconds: int = rules.MATCH_WINDOW_SECONDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`reconcile`, but match only rows within ``seconds`` and add ``lag_seconds``.

    Non-skewed ids use one full outer join. For a skewed id, such as a placeholder, that join would
    compare every pair in a single task, so those rows are joined by time bucket instead.
    """
    window_micros = window_bound_micros(seconds)
    purchase_df, order_df = _prepare_join_inputs(
        purchases, ledger, "transaction_id", "order_id", carry
    )
    skewed_keys = find_skewed_keys(
        purchase_df.select(_PURCHASE_ID), order_df.select(_ORDER_ID)
    )

    def is_skewed(key: str) -> Column:
        in_skewed_keys = col(key).isin(
            [value for value in skewed_keys if value is not None]
        )
        return when(col(key).isNull(), None in skewed_keys).otherwise(in_skewed_keys)

    joined = purchase_df.filter(~is_skewed(_PURCHASE_ID)).join(
        order_df.filter(~is_skewed(_ORDER_ID)),
        (col(_PURCHASE_ID) == col(_ORDER_ID)) & _within_match_window(window_micros),
        "full",
    )
    if skewed_keys:
        skewed_inputs = purchase_df.filter(is_skewed(_PURCHASE_ID)), order_df.filter(
            is_skewed(_ORDER_ID)
        )
        joined = joined.unionByName(_join_by_time_bucket(*skewed_inputs, window_micros))
    with_lag = joined.withColumn(
        "lag_seconds", seconds_between(_PURCHASE_TIME, _ORDER_TIME)
    )
    return _reorder_columns(label_join_bucket(with_lag), RECONCILED_COLUMNS)


def label_join_bucket(
    df: DataFrame, left_key: str = _PURCHASE_ID, right_key: str = _ORDER_ID
) -> DataFrame:
    """Add ``join_bucket``, indicating which of the two join keys are non-null."""
    has_order = col(right_key).isNotNull()
    with_purchase = when(has_order, "both").otherwise("ga4_only")
    without_purchase = when(has_order, "shopify_only").otherwise("neither")
    bucket = when(col(left_key).isNotNull(), with_purchase).otherwise(without_purchase)
    return df.withColumn("join_bucket", bucket)


def add_revenue_delta(reconciled: DataFrame) -> DataFrame:
    """Add ``revenue_delta``: ledger minus GA4, with nulls as 0. Positive means under-reported."""
    delta = null_to_zero("shopify_total_price") - null_to_zero("ga4_revenue")
    return reconciled.withColumn("revenue_delta", delta.cast(MONEY_TYPE))


def classify_integrity(
    reconciled: DataFrame, reversed_statuses: Sequence[str] = rules.REVERSED_STATUSES
) -> DataFrame:
    """Add ``revenue_delta`` and ``integrity_status`` to each reconciled row.

    Any row without a failure mode counts as a verified match, including rows with mismatched
    amounts and orders without an id.
    """
    mode = failure_mode(
        tracked=col(_PURCHASE_ID).isNotNull(),
        ordered=col(_ORDER_ID).isNotNull(),
        reversed_order=is_reversed(reversed_statuses),
    )
    classified = add_revenue_delta(reconciled).withColumn(
        "integrity_status", integrity_status(mode)
    )
    renames = {
        _PURCHASE_TIME: "ga4_event_timestamp_utc",
        _ORDER_TIME: "shopify_timestamp",
        "shopify_total_price": "shopify_revenue",
    }
    return _reorder_columns(classified.withColumnsRenamed(renames), CLASSIFIED_COLUMNS)


def _prepare_join_inputs(
    purchases: DataFrame,
    ledger: DataFrame,
    left_key: str,
    right_key: str,
    carry: Sequence[str],
) -> list[DataFrame]:
    """Rename both inputs' columns to the reconciled schema and select only the output columns."""
    purchase_df = purchases.withColumnRenamed(left_key, _PURCHASE_ID)
    order_df = ledger.withColumnsRenamed(
        {
            right_key: _ORDER_ID,
            "created_at_utc": _ORDER_TIME,
            "total_price": "shopify_total_price",
        }
    )
    output_cols = {*RECONCILED_COLUMNS, *carry}
    return [
        df.select(*[name for name in df.columns if name in output_cols])
        for df in (purchase_df, order_df)
    ]


def _reorder_columns(df: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    columns = df.columns
    existing_leading_cols = [name for name in leading_cols if name in columns]
    return df.select(
        *existing_leading_cols, *[name for name in columns if name not in leading_cols]
    )


def _within_match_window(window_micros: int) -> Column:
    return F.abs(micros_between(_PURCHASE_TIME, _ORDER_TIME)) < window_micros


def _join_by_time_bucket(
    purchase_df: DataFrame, order_df: DataFrame, window_micros: int
) -> DataFrame:
    """Run a full outer range join keyed on id and time buckets of width ``2 * window_micros``."""
    candidates = skew_join(
        purchase_df.withColumn(
            "_span", _time_bucket(unix_micros(_PURCHASE_TIME), window_micros)
        ),
        order_df.withColumn(
            "_reached", explode(_overlapping_time_buckets(_ORDER_TIME, window_micros))
        ),
        [_PURCHASE_ID, "_span"],
        [_ORDER_ID, "_reached"],
    )
    result = candidates.filter(_within_match_window(window_micros)).drop(
        "_span", "_reached"
    )
    purchase_cols = (_PURCHASE_ID, _PURCHASE_TIME)
    order_cols = (_ORDER_ID, _ORDER_TIME)
    for unmatched in (
        _anti_join_within_window(
            purchase_df, *purchase_cols, order_df.select(*order_cols), window_micros
        ),
        _anti_join_within_window(
            order_df, *order_cols, purchase_df.select(*purchase_cols), window_micros
        ),
    ):
        result = result.unionByName(unmatched, allowMissingColumns=True)
    return result


def _time_bucket(micros: Column, window_micros: int) -> Column:
    return floor_div(micros, 2 * window_micros)


def _overlapping_time_buckets(time_col: str, window_micros: int) -> Column:
    """Return the two consecutive time buckets that a row's match window overlaps."""
    first_bucket = _time_bucket(unix_micros(time_col) - window_micros, window_micros)
    return array(first_bucket, first_bucket + 1)


def _anti_join_within_window(
    df: DataFrame, key: str, time_col: str, other_df: DataFrame, window_micros: int
) -> DataFrame:
    """Return the rows of ``df`` with no ``(id, time)`` in ``other_df`` within the match window.

    Every window that overlaps a bucket covers either its start or its end, so two timestamps per
    bucket summarize the coverage and no pairwise comparison is needed.
    """
    micros = unix_micros(time_col)
    windows = (
        other_df.toDF(key, time_col)
        .dropna()
        .select(
            key,
            time_col,
            posexplode(_overlapping_time_buckets(time_col, window_micros)).alias(
                "_later", "_span"
            ),
        )
    )
    coverage = windows.groupBy(key, "_span").agg(
        F.max(when(col("_later") == 1, micros + window_micros)).alias("_until"),
        F.min(when(col("_later") == 0, micros - window_micros)).alias("_from"),
    )
    joined = skew_lookup_join(
        df.withColumn("_span", _time_bucket(micros, window_micros)),
        coverage,
        [key, "_span"],
    )
    has_match = (micros < col("_until")) | (micros > col("_from"))
    return joined.filter(~coalesce(has_match, lit(False))).select(*df.columns)
