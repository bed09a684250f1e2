"""Test that estimates stay within their error bounds on inputs that exceed sketch capacity."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)

from ledgerlens.operators import sketches
from ledgerlens.plans import estimates, inputs
from ledgerlens.sources.tables import read_table
from tests.rows import timestamp_at, make_df, collect_sorted_tuples


def make_visits_df(spark, num_rows: int, visitor_expr):
    """Build three days of events for one source. ``visitor_expr`` maps row IDs to visitor IDs."""
    params_type = "array<struct<key: string, value: struct<string_value: string>>>"
    return spark.range(num_rows).select(
        struct(lit("ads").alias("source")).alias("traffic_source"),
        (col("id") % 3).cast("string").alias("event_date"),
        visitor_expr.cast("string").alias("user_pseudo_id"),
        lit("page_view").alias("event_name"),
        lit(None).cast(params_type).alias("event_params"),
    )


def test_reach_is_within_tolerance_and_ignores_duplicates(spark):
    def estimate_reach(events_df):
        reach_df = sketches.estimate_channel_reach(
            sketches.build_daily_reach_sketches(events_df)
        )
        return dict(collect_sorted_tuples(reach_df, "event_date", "visitors"))

    events_df = make_visits_df(spark, 600_000, col("id") % 400_000)
    reach_by_date = estimate_reach(events_df)
    assert reach_by_date == pytest.approx(
        {"0": 200_000, "1": 200_000, "2": 200_000, "all": 400_000}, rel=0.05
    )
    assert estimate_reach(events_df.union(events_df).repartition(3)) == reach_by_date


def test_reach_is_exact_for_small_inputs_and_counts_empty_strings(spark, awkward_dir):
    events_df = read_table(spark, awkward_dir, "web_events").select(
        "traffic_source.source",
        explode(array("event_date", lit("all"))),
        "user_pseudo_id",
    )
    exact_df = events_df.groupBy("source", "col").agg(
        F.count("*"), count_distinct("user_pseudo_id")
    )
    assert collect_sorted_tuples(
        estimates.approx_channel_reach(spark, awkward_dir)
    ) == collect_sorted_tuples(exact_df)


def test_overlap_is_within_tolerance_and_ignores_duplicates(spark):
    purchases_df = spark.range(500_000).select(
        col("id").cast("string").alias("transaction_id")
    )
    ledger_df = spark.range(100_000, 800_000).select(
        col("id").cast("string").alias("order_id")
    )
    overlap = sketches.estimate_id_overlap(purchases_df, ledger_df).first()
    assert overlap[:2] == (500_000, 700_000)
    assert overlap[2:4] == pytest.approx((500_000, 700_000), rel=0.02)
    assert overlap[4:] == pytest.approx((400_000, 300_000, 100_000), abs=0.03 * 800_000)
    overlap_with_duplicates = sketches.estimate_id_overlap(
        purchases_df.union(purchases_df), ledger_df.coalesce(1)
    ).first()
    assert overlap_with_duplicates[2:] == overlap[2:]


def test_overlap_is_exact_for_small_inputs(spark, awkward_dir, empty_dir):
    purchases_df, ledger_df = inputs.load_purchases_and_ledger(spark, awkward_dir)
    transaction_ids = collect_sorted_tuples(purchases_df, "transaction_id")
    order_ids = collect_sorted_tuples(ledger_df.select("order_id").dropna())
    a, b = set(transaction_ids), set(order_ids)
    expected = tuple(map(len, (transaction_ids, order_ids, a, b, a & b, b - a, a - b)))
    assert collect_sorted_tuples(estimates.approx_id_overlap(spark, awkward_dir)) == [
        expected
    ]
    assert collect_sorted_tuples(estimates.approx_id_overlap(spark, empty_dir)) == [
        (0,) * 7
    ]


def test_detects_hot_keys_in_high_cardinality_input(spark):
    bucket = col("id") % 1000
    visitor_expr = (
        when(bucket < 330, "third")
        .when(bucket < 340, "")
        .when(bucket < 344, "too rare")
    )
    events_df = make_visits_df(
        spark, 1_000_000, visitor_expr.otherwise(col("id").cast("string"))
    )
    estimated_counts = dict(
        collect_sorted_tuples(
            sketches.estimate_hot_keys(events_df), "key_value", "estimated_rows"
        )
    )
    assert estimated_counts == pytest.approx({"third": 330_000, "": 10_000}, abs=5000)


def test_detects_hot_transaction_ids(spark, awkward_dir):
    counts = Counter(
        key
        for key, in collect_sorted_tuples(
            inputs.load_purchases(spark, awkward_dir), "transaction_id"
        )
    )
    rows = (
        estimates.approx_hot_keys(spark, awkward_dir)
        .filter("kind = 'transaction'")
        .collect()
    )
    hot_keys = {key for key, count in counts.items() if count >= counts.total() / 100}
    assert hot_keys and hot_keys <= {row.key_value for row in rows}
    for _, key, estimate, total in rows:
        assert total == counts.total() and estimate == counts[key] >= total / 200


def assert_quantile_ranks(quantiles_df, lags_by_stream: dict):
    rows = collect_sorted_tuples(quantiles_df)
    assert [row[:2] for row in rows] == [
        (s, p) for s in sorted(lags_by_stream) for p in (1, 50, 90, 95, 99)
    ]
    for stream_id, percentile, pair_count, lag_seconds in rows:
        lags = np.asarray(lags_by_stream[stream_id])
        lag_micros = round(lag_seconds * 1e6)
        assert pair_count == lags.size and lag_micros in lags
        assert 100 * np.mean(lags <= lag_micros) >= percentile - 0.5
        assert 100 * np.mean(lags < lag_micros) <= percentile + 0.5


@pytest.mark.parametrize("tables", ["shop", "awkward"])
def test_lag_quantiles_on_full_datasets(spark, data_root, awkward_dir, tables):
    data_dir = awkward_dir if tables == "awkward" else str(data_root / "sf0.1")
    purchases_df, ledger_df = inputs.load_purchases_and_ledger(
        spark, data_dir, carry=["stream_id"]
    )
    lag_micros = unix_micros("created_at_utc") - unix_micros("event_timestamp_utc")
    pairs_df = purchases_df.join(ledger_df, col("transaction_id") == col("order_id"))
    lags_by_stream = dict(
        pairs_df.groupBy("stream_id").agg(collect_list(lag_micros)).collect()
    )
    assert_quantile_ranks(
        estimates.approx_match_lag_quantiles(spark, data_dir), lags_by_stream
    )


def test_lag_quantiles_with_skewed_join_key(spark):
    rng = np.random.default_rng(8)
    purchase_seconds = rng.integers(0, 10**6, 3001)
    order_seconds = rng.integers(0, 10**3, 1777) ** 2
    purchases = [("", 1, timestamp_at(int(second))) for second in purchase_seconds] + [
        ("A", 1, timestamp_at(0))
    ]
    orders = [("", timestamp_at(int(second))) for second in order_seconds] + [
        ("A", timestamp_at(0))
    ]
    quantiles_df = sketches.estimate_match_lag_quantiles(
        make_df(
            spark,
            "transaction_id string, stream_id bigint, event_timestamp_utc timestamp",
            purchases,
        ),
        make_df(spark, "order_id string, created_at_utc timestamp", orders),
    )
    assert_quantile_ranks(
        quantiles_df,
        {1: np.append(np.subtract.outer(order_seconds, purchase_seconds), 0) * 10**6},
    )
