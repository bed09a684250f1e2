"""Derive a control ledger with a known number of faults from purchases to evaluate the checks.

Each random value is a hash of the seed, the row's content and its index among duplicate rows, so
results are independent of input order, partitioning and task retries. Counting duplicates requires
a shuffle, so derived orders keep their ``row_key`` for reuse in the next step.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    inline,
    length,
    lit,
    md5,
    octet_length,
    regexp_extract,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from ledgerlens import rules
from ledgerlens.functions.amounts import PRICE_TYPE
from ledgerlens.functions.draws import (
    RANDOM_BITS,
    random_bits,
    random_int_below,
    random_price,
)
from ledgerlens.functions.labels import failure_mode, is_reversed
from ledgerlens.functions.times import MICROS_PER_SECOND
from ledgerlens.operators.ordered import number_rows
from ledgerlens.operators.skew import skew_lookup_join, repeat_rows, get_rows_per_slice
from ledgerlens.operators.totals import as_totals
from ledgerlens.sources.scratch import stash

ROW_KEY = "row_key"
UNMATCHED_PREFIX = "GHOST_"

# Price ranges in dollars, and exclusive upper bounds for the delays in seconds.
IMPUTED_PRICE_RANGE = (25, 250)
UNMATCHED_PRICE_RANGE = (15, 250)
MAX_MATCHED_DELAY_SECONDS = 300
MAX_UNMATCHED_DELAY_SECONDS = 3600

_ORDERS_PER_TASK = 250_000
_BITS_PER_PASS = 12


def with_row_key(rows: DataFrame) -> DataFrame:
    """Add ``row_key`` if missing: a hash of the row plus its index among duplicate rows."""
    if ROW_KEY in rows.columns:
        return rows
    string_cols = [
        (unix_micros(name) if dtype == "timestamp" else F.col(name)).cast("string")
        for name, dtype in rows.dtypes
    ]
    length_prefixed = [
        concat_ws(":", octet_length(col), col, lit("|")) for col in string_cols
    ]
    indexed = repeat_rows(
        rows.groupBy(*rows.columns).agg(count("*").alias("_n")), "_n", "_copy"
    )
    key = concat_ws("#", md5(concat(*length_prefixed)), "_copy")
    return stash(indexed.select(*rows.columns, key.alias(ROW_KEY)))


def seeded_shuffle(rows: DataFrame, seed: int = rules.SEED) -> DataFrame:
    """Return all rows in a reproducible random order, numbered by ``row_position``."""
    sort_cols = [random_bits(seed, "shuffle", F.col(ROW_KEY)), ROW_KEY]
    shuffled, _ = number_rows(with_row_key(rows), sort_cols, "row_position")
    return shuffled.select("row_position", *rows.columns)


def impute_revenue(
    rows: DataFrame,
    column: str = "ga4_revenue",
    low: float = IMPUTED_PRICE_RANGE[0],
    high: float = IMPUTED_PRICE_RANGE[1],
    seed: int = rules.SEED,
) -> DataFrame:
    """Replace null, unparseable, zero and negative amounts with a random price."""
    amount = F.col(column).try_cast(PRICE_TYPE)
    fill_value = random_price(low, high, seed, "price", F.col(ROW_KEY))
    imputed = with_row_key(rows).withColumn(
        column, when(amount > 0, amount).otherwise(fill_value)
    )
    return imputed.select(*rows.columns)


def mark_reversals(
    rows: DataFrame, rate: float = rules.REVERSAL_RATE, seed: int = rules.SEED
) -> DataFrame:
    """Add ``financial_status``: voided or refunded on exactly floor(n * rate) rows, else paid."""
    if not 0 <= rate <= 1:
        raise ValueError(f"the reversal rate must be from 0 to 1, not {rate}")
    keyed = with_row_key(rows)
    is_sampled = _in_exact_sample(
        keyed, random_bits(seed, "reverse", F.col(ROW_KEY)), rate
    )
    reversal_status = when(
        random_int_below(2, seed, "kind", F.col(ROW_KEY)) == 0, "voided"
    ).otherwise("refunded")
    status = when(is_sampled, reversal_status).otherwise("paid")
    return keyed.select(*rows.columns, status.alias("financial_status"))


def derive_matched_orders(
    purchases: DataFrame, rate: float = rules.REVERSAL_RATE, seed: int = rules.SEED
) -> DataFrame:
    """Generate one order per purchase row, created within five minutes after the purchase.

    ``rate`` is the fraction of orders marked as reversed.
    """
    keyed = with_row_key(
        purchases.select("transaction_id", "ga4_revenue", "event_timestamp_utc")
    )
    with_status = mark_reversals(impute_revenue(keyed, seed=seed), rate, seed)
    delay = (
        random_int_below(MAX_MATCHED_DELAY_SECONDS, seed, "delay", F.col(ROW_KEY))
        * MICROS_PER_SECOND
    )
    return with_status.select(
        F.col("transaction_id").alias("order_id"),
        F.col("ga4_revenue").alias("total_price"),
        "financial_status",
        timestamp_micros(unix_micros("event_timestamp_utc") + delay).alias(
            "created_at_utc"
        ),
        lit(True).alias("has_ga4_match"),
        ROW_KEY,
    )


def bootstrap_unmatched_orders(
    matched: DataFrame,
    rate: float = rules.SUPPRESSION_RATE,
    seed: int = rules.SEED,
    prefix: str = UNMATCHED_PREFIX,
) -> DataFrame:
    """Generate enough paid orders without a purchase to make up ``rate`` of the combined ledger.

    Timestamps are resampled from the matched orders to follow the shop's time-of-day distribution.
    """
    if not 0 <= rate < 1:
        raise ValueError(f"the suppression rate must be from 0 to below 1, not {rate}")
    target_count = int(matched.count() * rate / (1 - rate))
    timestamps = matched.select(unix_micros("created_at_utc").alias("micros")).dropna()
    timestamp_lookup, timestamp_count = number_rows(timestamps, ["micros"], "pick")

    row_id = F.col("id")
    id_range = matched.sparkSession.range(
        0, target_count, 1, target_count // _ORDERS_PER_TASK + 1
    )
    sample_indices = id_range.withColumn(
        "pick", random_int_below(max(timestamp_count, 1), seed, "pick", row_id) + 1
    )
    delay = (
        random_int_below(MAX_UNMATCHED_DELAY_SECONDS, seed, "unmatched delay", row_id)
        * MICROS_PER_SECOND
    )
    return skew_lookup_join(
        sample_indices, timestamp_lookup, ["pick"], fact_count=timestamp_count
    ).select(
        format_string("%s%04d", lit(prefix), row_id).alias("order_id"),
        random_price(*UNMATCHED_PRICE_RANGE, seed, "unmatched price", row_id).alias(
            "total_price"
        ),
        lit("paid").alias("financial_status"),
        timestamp_micros(F.col("micros") + delay).alias("created_at_utc"),
        lit(False).alias("has_ga4_match"),
        row_id.cast("string").alias(ROW_KEY),
    )


def combine_orders(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Union both order tables by name, using the columns of ``matched``. Duplicates are kept."""
    return matched.union(unmatched.select(*matched.columns))


def inject_faults(
    purchases: DataFrame,
    suppress: float = rules.SUPPRESSION_RATE,
    reverse: float = rules.REVERSAL_RATE,
    seed: int = rules.SEED,
    prefix: str = UNMATCHED_PREFIX,
) -> DataFrame:
    """Build a shuffled control ledger of matched and unmatched orders from typed purchases."""
    matched = derive_matched_orders(purchases, reverse, seed)
    unmatched = bootstrap_unmatched_orders(matched, suppress, seed, prefix)
    return seeded_shuffle(combine_orders(matched, unmatched), seed).drop(ROW_KEY)


def find_unused_prefix(purchases: DataFrame, prefix: str = UNMATCHED_PREFIX) -> str:
    """Return ``prefix`` with underscores appended until no purchase id starts with it."""
    underscores = regexp_extract("transaction_id", rf"\A{re.escape(prefix)}(_*)", 1)
    collisions = purchases.filter(F.col("transaction_id").startswith(prefix))
    max_underscores = collisions.agg(F.max(length(underscores))).first()[0]
    return prefix if max_underscores is None else prefix + "_" * (max_underscores + 1)


def score_detection(control_ledger: DataFrame, classified: DataFrame) -> DataFrame:
    """Compare the ids expected from the control ledger with the detected ids, per mode."""
    expected_mode = failure_mode(F.col("has_ga4_match"), lit(True), is_reversed())
    expected = control_ledger.select(
        F.col("order_id").alias("transaction_id"),
        expected_mode.alias("mode"),
        lit(True).alias("is_planted"),
    )
    detected = as_totals(classified).select("transaction_id", "mode", lit(False))
    comparison = (
        expected.union(detected)
        .groupBy("transaction_id", "mode")
        .agg(
            bool_or("is_planted").alias("planted"),
            (~bool_and("is_planted")).alias("detected"),
        )
    )

    def score_mode(mode: str) -> Column:
        is_expected, is_detected = (
            (F.col("mode") == mode) & F.col(name) for name in ("planted", "detected")
        )
        return struct(
            lit(mode).alias("mode"),
            count_if(is_expected).alias("planted"),
            count_if(is_detected).alias("detected"),
            count_if(is_expected & ~is_detected).alias("missed"),
            count_if(is_detected & ~is_expected).alias("false_alarms"),
        )

    scores = array(*[score_mode(mode) for mode in rules.INTEGRITY_STATUS])
    return comparison.agg(scores.alias("scores")).select(inline("scores"))


def _in_exact_sample(rows: DataFrame, random_value: Column, rate: float) -> Column:
    """Return a predicate matching the floor(n * rate) rows with the lowest random values.

    Uses radix selection to avoid a global sort. Each pass counts rows by the next bits of their
    value and narrows to the bucket containing the threshold. Only the final bucket, at most one
    slice of rows, is collected and sorted.
    """
    candidates = rows.select(random_value.alias("number"), ROW_KEY)
    shift = RANDOM_BITS
    target_rank = None
    while True:
        shift -= _BITS_PER_PASS
        leading_bits = shiftright("number", shift)
        histogram = sorted(candidates.groupBy(leading_bits).count().collect())
        if target_rank is None:
            target_rank = int(sum(bucket_size for _, bucket_size in histogram) * rate)
        if not target_rank:
            return lit(False)
        for bucket_id, bucket_size in histogram:
            if target_rank <= bucket_size:
                break
            target_rank -= bucket_size
        candidates = candidates.filter(leading_bits == bucket_id)
        if bucket_size <= get_rows_per_slice(rows.sparkSession) or not shift:
            threshold, threshold_key = sorted(candidates.collect())[target_rank - 1]
            return (random_value < threshold) | (
                (random_value == threshold) & (F.col(ROW_KEY) <= threshold_key)
            )
