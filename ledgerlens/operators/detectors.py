"""One detector per failure mode. Each returns the offending rows; findings may overlap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from ledgerlens import rules
from ledgerlens.functions.amounts import (
    MONEY_TYPE,
    finite_or_null,
    sum_money,
    null_to_zero,
    total,
)
from ledgerlens.functions.draws import random_bits
from ledgerlens.functions.labels import is_purchase_event, is_reversed, is_tagged
from ledgerlens.functions.params import param, tracked_revenue
from ledgerlens.functions.times import utc_date
from ledgerlens.operators.referrers import with_paid_source
from ledgerlens.operators.skew import skew_lookup_join, skew_join
from ledgerlens.operators.totals import aggregate_by_transaction, revenue_measures

# Event parameters that some detectors need in addition to the staged ones.
REFERRER_PARAM = {"page_referrer": ("page_referrer", "string_value")}
FRACTIONAL_REVENUE_PARAM = {"fractional_revenue": ("value", "double_value")}


def find_suppressed_orders(purchases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return orders with a non-null id and no matching purchase, regardless of status."""
    tracked_ids = purchases.select(col("transaction_id").alias("order_id")).distinct()
    return skew_lookup_join(
        ledger.dropna(subset="order_id"), tracked_ids, ["order_id"], "left_anti"
    )


def find_orphan_purchases(purchases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return purchases with no matching order in the ledger."""
    order_ids = ledger.select(col("order_id").alias("transaction_id")).distinct()
    return skew_lookup_join(purchases, order_ids, ["transaction_id"], "left_anti")


def find_phantom_purchases(
    purchases: DataFrame,
    ledger: DataFrame,
    reversed_statuses: Sequence[str] = rules.REVERSED_STATUSES,
) -> DataFrame:
    """Join each purchase to every reversed order with the same id."""
    reversed_orders = ledger.filter(is_reversed(reversed_statuses))
    return skew_join(purchases, reversed_orders, ["transaction_id"], ["order_id"]).drop(
        "order_id"
    )


def find_cross_domain_dropoffs(
    purchases: DataFrame, paid_referrers: DataFrame
) -> DataFrame:
    """Return purchases attributed to direct traffic whose ``page_referrer`` is a paid channel."""
    direct_purchases = purchases.filter(col("session_source") == rules.DIRECT_TRAFFIC)
    return with_paid_source(direct_purchases, paid_referrers).filter(_is_cross_domain())


def find_unattributed_purchases(
    purchases: DataFrame, fields: Sequence[str] = ("utm_source",)
) -> DataFrame:
    """Return purchases where any of the given campaign tags is null or a placeholder."""
    return purchases.filter(_is_unattributed(fields))


def duplicate_fires(purchases: DataFrame) -> DataFrame:
    """Return ids that occur on more than one purchase, with their ``fire_count``."""
    fire_counts = purchases.groupBy("transaction_id").agg(
        count("*").alias("fire_count")
    )
    return fire_counts.filter(col("fire_count") > 1)


def summarize_duplicate_fire_causes(purchases: DataFrame) -> DataFrame:
    """Summarize duplicate purchases and their excess revenue by UTC day and cause.

    A duplicate with the same timestamp is a double fire, which indicates a tag issue. A later one
    is a reload, which indicates a confirmation page issue. Placeholder ids are excluded because
    their rows represent distinct sales.
    """
    by_timestamp = (
        purchases.filter(~col("transaction_id").isin(*rules.PLACEHOLDER_IDS))
        .groupBy("transaction_id", "event_timestamp_utc")
        .agg(
            count("*").alias("rows"),
            total("ga4_revenue").alias("revenue"),
            F.min(null_to_zero("ga4_revenue")).alias("once"),
        )
    )
    by_day = by_timestamp.groupBy(
        "transaction_id", utc_date("event_timestamp_utc").alias("day")
    ).agg(
        *[F.sum(name).alias(name) for name in ("rows", "revenue", "once")],
        count("*").alias("instants"),
        min_by("once", "event_timestamp_utc").alias("earliest"),
    )
    is_first_day = col("day") == F.min("day").over(Window.partitionBy("transaction_id"))
    return (
        by_day.withColumn("original", when(is_first_day, col("earliest")))
        .groupBy("day")
        .agg(
            F.sum("rows").alias("purchases"),
            F.sum(col("rows") - col("instants")).alias("double_fires"),
            F.sum(col("revenue") - col("once")).alias("double_fire_revenue"),
            (F.sum("instants") - count("original")).alias("reloads"),
            (F.sum("once") - total("original")).alias("reload_revenue"),
        )
    )


def find_unreported_refunds(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return phantom ids that still show tracked revenue because they have no refund event.

    Placeholder ids are excluded because their rows represent distinct sales.
    """
    transaction_events = events.filter(
        col("event_name").isin(rules.PURCHASE_EVENT, rules.REFUND_EVENT)
    ).select(
        "event_name",
        param("transaction_id").alias("transaction_id"),
        tracked_revenue().alias("value"),
    )
    totals = aggregate_by_transaction(
        transaction_events.filter(~col("transaction_id").isin(*rules.PLACEHOLDER_IDS)),
        ledger,
        refunds=count_if(~is_purchase_event()),
        tracked_revenue=total("value"),
        reversed_revenue=sum_money("total_price", is_reversed()),
    )
    unreported = totals.filter((col("mode") == rules.PHANTOM) & (col("refunds") == 0))
    return unreported.select(
        "transaction_id", "purchase_rows", "tracked_revenue", "reversed_revenue"
    )


def find_amount_mismatches(purchases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return non-reversed purchase/order pairs whose amounts differ by a dollar or more.

    The tracked amount is ``ga4_revenue``, falling back to ``fractional_revenue`` rounded to cents.
    Smaller differences are ignored because integer amounts truncate the cents.
    """
    amount = coalesce(
        col("ga4_revenue").cast(MONEY_TYPE),
        finite_or_null(col("fractional_revenue")).try_cast(MONEY_TYPE),
    )
    tracked_amounts = purchases.select(
        "transaction_id", amount.alias("tracked_amount")
    ).dropna()
    orders = ledger.filter(~is_reversed() & col("total_price").isNotNull())
    joined = skew_join(
        tracked_amounts,
        orders.select("order_id", "total_price", "financial_status"),
        ["transaction_id"],
        ["order_id"],
    )
    delta = (col("total_price") - col("tracked_amount")).cast(MONEY_TYPE)
    return (
        joined.drop("order_id")
        .withColumn("revenue_delta", delta)
        .filter(F.abs(delta) >= 1)
    )


def audit_join_fanout(purchases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return ids that fan out in the reconciliation join, with the excess revenue on each side."""
    purchase_rows = col("purchase_rows")
    order_rows = col("order_rows")
    totals = aggregate_by_transaction(purchases, ledger, **revenue_measures())
    return totals.filter(purchase_rows * order_rows > 1).select(
        "transaction_id",
        purchase_rows,
        order_rows,
        (purchase_rows * order_rows).alias("joined_rows"),
        (col("tracked_revenue") * (order_rows - 1)).alias("excess_tracked_revenue"),
        (col("ledger_revenue") * (purchase_rows - 1))
        .cast(MONEY_TYPE)
        .alias("excess_ledger_revenue"),
    )


def build_transaction_findings(
    purchases: DataFrame, ledger: DataFrame, paid_referrers: DataFrame
) -> DataFrame:
    """Return ids that have at least one finding, with a boolean flag for each failure mode."""
    flags = {
        "suppressed": col("mode") == rules.SUPPRESSED,
        "ghost": col("mode") == rules.GHOST,
        "duplicated": col("purchase_rows") > 1,
        "phantom": col("mode") == rules.PHANTOM,
        "cross_domain": col("cross_domain_rows") > 0,
        "unattributed": col("unattributed_rows") > 0,
    }
    flagged = _aggregate_detector_inputs(purchases, ledger, paid_referrers).withColumns(
        flags
    )
    return flagged.filter(greatest(*flags)).select("transaction_id", *flags)


def rank_risks(
    purchases: DataFrame,
    ledger: DataFrame,
    paid_referrers: DataFrame,
    risk_register: Sequence[tuple[str, int, int]] = rules.RISK_REGISTER,
) -> DataFrame:
    """Rank the risk register by severity * probability and add each detector's finding count."""
    finding_counts = {
        "FM-01": total("order_rows", col("mode") == rules.SUPPRESSED),
        "FM-02": total("cross_domain_rows"),
        "FM-03": total(col("purchase_rows") * col("reversed_rows")),
        "FM-04": total("unattributed_rows"),
        "FM-05": count_if(col("purchase_rows") > 1),
    }
    ranked = sorted(risk_register, key=lambda risk: (-risk[1] * risk[2], risk[0]))
    risks = [
        struct(
            lit(mode).alias("mode"),
            lit(severity).alias("severity"),
            lit(probability).alias("probability"),
            lit(severity * probability).alias("rpn"),
            finding_counts[mode].alias("findings"),
            lit(priority).alias("priority"),
        )
        for priority, (mode, severity, probability) in enumerate(ranked, start=1)
    ]
    aggregated = _aggregate_detector_inputs(purchases, ledger, paid_referrers).agg(
        array(*risks).alias("risks")
    )
    return aggregated.select(inline("risks"))


def sample_discrepancies(
    purchases: DataFrame,
    ledger: DataFrame,
    sample_size: int = 10,
    seed: int = rules.SEED,
) -> DataFrame:
    """Sample up to ``sample_size`` ids per failure mode and day, uniformly and deterministically.

    Each id is dated by its first order, falling back to its first purchase.
    """
    first_seen = coalesce(F.min("created_at_utc"), F.min("event_timestamp_utc"))
    totals = aggregate_by_transaction(purchases, ledger, day=utc_date(first_seen))
    discrepancies = totals.filter(col("mode") != rules.VERIFIED).select(
        "mode", "day", "transaction_id"
    )
    # Spark optimizes a row_number filter into a map-side top-k. A count over the same window
    # would prevent that, so the population is counted separately.
    stratum_window = Window.partitionBy("mode", "day")
    sample_window = stratum_window.orderBy(
        random_bits(seed, "sample", col("transaction_id")), "transaction_id"
    )
    sampled = discrepancies.withColumn("pick", row_number().over(sample_window)).filter(
        col("pick") <= sample_size
    )
    return (
        sampled.unionByName(
            discrepancies.groupBy("mode", "day").count(), allowMissingColumns=True
        )
        .select(
            "mode",
            "day",
            "pick",
            "transaction_id",
            F.max("count").over(stratum_window).alias("population"),
        )
        .dropna(subset="pick")
    )


def _is_cross_domain() -> Column:
    return (col("session_source") == rules.DIRECT_TRAFFIC) & col(
        "paid_source"
    ).isNotNull()


def _is_unattributed(fields: Sequence[str] = ("utm_source",)) -> Column:
    return array_contains(array(*[is_tagged(col(name)) for name in fields]), False)


def _aggregate_detector_inputs(
    purchases: DataFrame, ledger: DataFrame, paid_referrers: DataFrame
) -> DataFrame:
    """Compute the per-id aggregates for all detectors in a single pass over the purchases."""
    return aggregate_by_transaction(
        with_paid_source(purchases, paid_referrers),
        ledger,
        cross_domain_rows=count_if(_is_cross_domain()),
        unattributed_rows=count_if(col("is_purchase") & _is_unattributed()),
    )
