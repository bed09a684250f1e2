"""Test that the control ledger is deterministic and contains exactly the requested faults."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import length, rand

from ledgerlens.operators import faults
from ledgerlens.operators.balances import summarize_ledger
from ledgerlens.plans import control
from tests.compare import assert_tables_equal, to_row_multiset
from tests.rows import START, make_df, order, collect_sorted_tuples

EXPORT_SCHEMA = (
    "transaction_id string, ga4_revenue bigint, event_timestamp_utc timestamp"
)


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [(f"T{n}", n % 3 or None, START) for n in range(600)] + [
        ("copy", None, START)
    ] * 300
    return make_df(spark, EXPORT_SCHEMA, rows + [("undated", 5, None)] * 4)


@pytest.fixture(scope="module")
def control_ledger(purchases):
    return faults.inject_faults(purchases)


def test_fault_counts_are_exact(control_ledger):
    assert collect_sorted_tuples(summarize_ledger(control_ledger)) == [
        (1063, 904, 159, 45, 1018, 0, 15.0, 4.2)
    ]
    assert [row.row_position for row in control_ledger.collect()] == list(
        range(1, 1064)
    )


def test_random_values_are_in_range_and_vary_across_duplicates(control_ledger):
    rows = control_ledger.toArrow().to_pylist()
    duplicate_orders = [row for row in rows if row["order_id"] == "copy"]
    injected_orders = [row for row in rows if not row["has_ga4_match"]]
    # An injected order is offset from a matched order's already delayed timestamp.
    for orders, min_price, max_delay in [
        (duplicate_orders, 25, 300),
        (injected_orders, 15, 299 + 3600),
    ]:
        prices = {row["total_price"] for row in orders}
        assert min_price <= min(prices) < 35 and 240 < max(prices) <= 250
        assert len(prices) > 0.9 * len(orders)
        assert all(
            START <= row["created_at_utc"] < START + timedelta(seconds=max_delay)
            for row in orders
        )
    assert {row["order_id"] for row in injected_orders} == {
        f"GHOST_{n:04d}" for n in range(159)
    }
    assert {row["created_at_utc"] for row in rows if row["order_id"] == "undated"} == {
        None
    }
    assert {row["financial_status"] for row in rows} == {"paid", "voided", "refunded"}


def test_output_depends_on_seed_but_not_row_order_or_partitioning(
    crowded_spark, purchases, control_ledger
):
    shuffled_df = purchases.orderBy(rand(1)).repartition(5)
    assert_tables_equal(faults.inject_faults(shuffled_df), control_ledger)
    assert to_row_multiset(faults.inject_faults(purchases, seed=7)) != to_row_multiset(
        control_ledger
    )


def test_imputes_missing_invalid_and_non_positive_revenue(spark):
    raw_df = make_df(
        spark, "cell string", [(None,), ("x",), ("NaN",), ("0",), ("-5",), ("4",)]
    )
    amounts = [
        amount
        for amount, in collect_sorted_tuples(faults.impute_revenue(raw_df, "cell"))
    ]
    assert amounts[0] == 4 and all(25 <= amount <= 250 for amount in amounts[1:])


def test_injected_orders_support_five_digit_ids_and_null_timestamps(spark):
    matched_df = make_df(spark, "ledger_orders", [order("A", seconds=None)] * 10_001)
    injected_df = faults.bootstrap_unmatched_orders(matched_df, rate=0.5)
    long_ids_df = injected_df.filter(length("order_id") > 10)
    assert collect_sorted_tuples(long_ids_df, "order_id", "created_at_utc") == [
        ("GHOST_10000", None)
    ]


@pytest.mark.parametrize(
    "plant, rate",
    [(faults.mark_reversals, -0.1), (faults.bootstrap_unmatched_orders, 1)],
)
def test_rejects_out_of_range_rate(purchases, plant, rate):
    with pytest.raises(ValueError, match="rate"):
        plant(purchases, rate)


def test_csv_output_preserves_shuffled_ledger_order(crowded_spark, tmp_path):
    lines = [" transaction_id, ga4_revenue ,event_date,event_timestamp_utc"]
    lines += [f"{n:03d},,20210105,2021-01-05 10:00:00 UTC" for n in range(40)]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    ledger_df = control.run_control_ledger(
        crowded_spark,
        f"{tmp_path}/export.csv",
        f"{tmp_path}/out",
        suppress=0.2,
        reverse=0.5,
    )
    files = sorted(tmp_path.glob("out/control_ledger_csv/*.csv"))
    written_ids = [
        line.split(",")[0]
        for file in files
        for line in file.read_text().splitlines()[1:]
    ]
    assert len(files) > 1
    assert written_ids == [
        order_id
        for _, order_id in collect_sorted_tuples(ledger_df, "row_position", "order_id")
    ]
    summary_df = crowded_spark.read.parquet(f"{tmp_path}/out/control_summary")
    assert collect_sorted_tuples(summary_df) == [(50, 40, 10, 20, 30, 0, 20.0, 40.0)]
