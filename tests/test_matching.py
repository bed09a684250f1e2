"""Tests that nearest-timestamp matching agrees with a sequential greedy implementation."""

import math
import random
from datetime import timedelta
from decimal import Decimal
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens import session
from ledgerlens.operators import matching
from ledgerlens.operators.matching import match_nearest
from ledgerlens.operators.nearest_pairs import settle_blocks
from ledgerlens.operators.skew import SLICE_ROWS_CONF_KEY
from ledgerlens.operators.staging import flatten_purchase_events
from ledgerlens.plans.matching import match_leftovers_by_time
from ledgerlens.sources.tables import read_table
from tests.rows import timestamp_at, make_df, collect_sorted_tuples

EVENTS_SCHEMA = (
    "transaction_id string, event_timestamp_utc timestamp, ga4_revenue bigint"
)
ORDERS_SCHEMA = "order_id string, created_at_utc timestamp, total_price decimal(18,2)"
SIDES_SCHEMA = """amount long, at long, is_order boolean, transaction_id string, order_id string,
    total_price long"""


def reference_greedy_match(
    events, orders, tolerance=timedelta(seconds=301)
) -> set[tuple]:
    """Greedily match ``(id, time, amount)`` rows one-to-one by amount, smallest time gap first."""
    candidates = [
        (
            abs(order[1] - event[1]),
            event[1],
            order[1],
            order,
            event[0] is None,
            event[0] or "",
            event,
        )
        for event in set(events)
        for order in set(orders)
        if None not in (*event[1:], *order) and math.floor(order[2]) == event[2]
    ]
    pairs = set()
    matched_events = set()
    matched_orders = set()
    for time_gap, _, _, order, _, _, event in sorted(candidates):
        if (
            time_gap < tolerance
            and event not in matched_events
            and order not in matched_orders
        ):
            pairs.add(order + event)
            matched_events.add(event)
            matched_orders.add(order)
    return pairs


def assert_matches(spark, events, orders):
    actual = collect_sorted_tuples(
        match_nearest(
            make_df(spark, EVENTS_SCHEMA, events), make_df(spark, ORDERS_SCHEMA, orders)
        )
    )
    assert len(actual) == len(set(actual)) and set(actual) == reference_greedy_match(
        events, orders
    )


@pytest.mark.parametrize("tables", ["shop", "awkward"])
def test_fallback_time_matching_agrees_with_reference_on_full_tables(
    spark, data_root, awkward_dir, tables
):
    data_dir = awkward_dir if tables == "awkward" else str(data_root / "sf0.1")
    purchases_df = flatten_purchase_events(read_table(spark, data_dir, "web_events"))
    events = collect_sorted_tuples(
        purchases_df, "transaction_id", "event_timestamp_utc", "ga4_revenue"
    )
    ledger_df = read_table(spark, data_dir, "ledger_orders")
    orders = collect_sorted_tuples(
        ledger_df, "order_id", "created_at_utc", "total_price"
    )
    matched_ids = {row[0] for row in events} & {row[0] for row in orders} - {None}
    expected = reference_greedy_match(
        *[
            [row for row in side if row[0] not in matched_ids]
            for side in (events, orders)
        ]
    )
    assert (
        expected
        and set(collect_sorted_tuples(match_leftovers_by_time(spark, data_dir)))
        == expected
    )


def test_matches_skewed_amount_across_many_blocks(crowded_spark):
    rng = random.Random(4)
    events = [
        (rng.choice([None, "a", "b"]), timestamp_at(rng.randrange(400) * 20), 10)
        for _ in range(300)
    ]
    orders = [
        (
            rng.choice("xyz"),
            timestamp_at(rng.randrange(400) * 20),
            Decimal(rng.choice(["10.00", "10.99"])),
        )
        for _ in range(300)
    ]
    assert_matches(crowded_spark, events, orders)


def test_burst_within_one_block_is_matched_in_smaller_blocks(crowded_spark):
    events = [("e", timestamp_at(i), 10) for i in range(200)]
    orders = [("o", timestamp_at(i + 0.01), Decimal(10)) for i in range(200)]
    with patch.object(
        matching, "_settle_blocks", wraps=matching._settle_blocks
    ) as settle_spy:
        assert_matches(crowded_spark, events, orders)
    pass_args = [call.args[1:4] for call in settle_spy.call_args_list]
    assert all(
        row_count < 40
        for row_count, block_width, tolerance in pass_args
        if block_width > tolerance
    )


@pytest.mark.parametrize("surplus", ["events", "orders"])
def test_imbalanced_inputs_do_not_create_oversized_blocks(spark, surplus):
    dense_rows = [
        (key, timestamp_at(i / 4)) for i in range(300) for key in (None, "a", "b")
    ]
    sparse_rows = [("x", timestamp_at(second)) for second in (-200, -9, 30.1, 90, 91)]
    events, orders = (
        (dense_rows, sparse_rows) if surplus == "events" else (sparse_rows, dense_rows)
    )
    with (
        session.settings(spark, {SLICE_ROWS_CONF_KEY: "10"}),
        patch.object(
            matching, "_settle_blocks", wraps=matching._settle_blocks
        ) as settle_spy,
    ):
        assert_matches(
            spark,
            [(key, time, 10) for key, time in events],
            [(key or "c", time, Decimal(10)) for key, time in orders],
        )
    pass_args = [call.args[1:4] for call in settle_spy.call_args_list]
    assert all(
        row_count < 100
        for row_count, block_width, tolerance in pass_args
        if block_width > tolerance
    )


def test_pruning_retains_all_matched_rows(spark):
    rng, tolerance = random.Random(5), 7

    def make_random_rows(amount: int, max_rows: int) -> set[tuple]:
        num_rows = rng.randint(0, max_rows)
        return {
            (rng.choice("abc"), rng.randint(-20, 20), amount) for _ in range(num_rows)
        }

    rows, matched_rows = [], set()
    for amount in range(150):
        events, orders = (
            make_random_rows(amount, max_rows) for max_rows in rng.sample([8, 60], 2)
        )
        rows += [(amount, time, False, key, None, None) for key, time, _ in events]
        rows += [(amount, time, True, None, key, amount) for key, time, _ in orders]
        for (
            order_id,
            order_at,
            _,
            transaction_id,
            event_at,
            _,
        ) in reference_greedy_match(events, orders, tolerance):
            matched_rows.add((amount, event_at, False, transaction_id, None, None))
            matched_rows.add((amount, order_at, True, None, order_id, amount))
    retained_rows = matching._prune_unmatchable_items(
        make_df(spark, SIDES_SCHEMA, rows), 5, tolerance
    ).collect()
    assert matched_rows <= set(retained_rows) and len(retained_rows) < 0.9 * len(rows)


def test_matches_chain_of_dependent_pairs(spark):
    offsets = [sum(range(200, 200 + i)) for i in range(60)]
    events = [("e", timestamp_at(offset), 10) for offset in offsets[::2]]
    assert_matches(
        spark,
        events,
        [("o", timestamp_at(offset), Decimal(10)) for offset in offsets[1::2]],
    )


MATCH_ROWS_STRATEGY = st.sets(
    st.tuples(st.sampled_from("ab"), st.integers(-40, 40), st.just(1)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(MATCH_ROWS_STRATEGY, MATCH_ROWS_STRATEGY, st.integers(1, 6))
def test_shifted_block_passes_converge_to_greedy_matching(events, orders, tolerance):
    null_fields = dict.fromkeys(
        ["transaction_id", "order_id", "order_at", "total_price"]
    )
    rows = [
        dict(null_fields, amount=1, at=time, is_order=False, transaction_id=key)
        for key, time, _ in events
    ]
    rows += [
        dict(
            null_fields,
            amount=1,
            at=time,
            is_order=True,
            order_id=key,
            order_at=time,
            total_price=1,
        )
        for key, time, _ in orders
    ]
    schema = pa.Table.from_pylist(rows).schema.append(
        pa.field("block_start", pa.int64())
    )
    block_width, offset, pairs = 6 * tolerance, 0, set()
    while rows:
        block_rows = [
            dict(row, block_start=row["at"] - (row["at"] + offset) % block_width)
            for row in rows
        ]
        output_rows = settle_blocks(
            pa.Table.from_pylist(block_rows, schema), block_width, tolerance
        ).to_pylist()
        rows = [
            row for row in output_rows if row["is_order"] or row["order_id"] is None
        ]
        matched_rows = [row for row in output_rows if row not in rows]
        pairs |= {
            (r["order_id"], r["order_at"], 1, r["transaction_id"], r["at"], 1)
            for r in matched_rows
        }
        offset += block_width // 2
    assert pairs == reference_greedy_match(events, orders, tolerance)
