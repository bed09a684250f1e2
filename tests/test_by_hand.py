"""Small test cases with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import raise_error

from ledgerlens.operators.staging import stage_purchases
from ledgerlens.operators.warehouse import Warehouse
from ledgerlens.plans import (
    attribution,
    collection,
    detection,
    matching,
    reconciliation,
    reports,
)
from tests.compare import assert_tables_equal, run_reference_query
from tests.rows import (
    append_table_files,
    timestamp_at,
    event,
    make_df,
    hit,
    message,
    epoch_micros_at,
    order,
    make_purchase,
    collect_sorted_tuples,
)

HOUR, DAY = 3600, 86_400


def make_purchase_with_source(
    transaction_id, source, revenue=10, seconds=0.0, **overrides
) -> dict:
    return make_purchase(
        transaction_id, revenue, seconds, {"utm_source": source}, **overrides
    )


def read_output_rows(spark, tmp_path, table_name: str, *columns: str) -> list[tuple]:
    return collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/{table_name}"), *columns
    )


def test_untracked_revenue_is_allocated_to_the_cent(spark, tmp_path):
    purchases = [
        make_purchase_with_source("A", "ads"),
        make_purchase_with_source(" #b", "mail"),
        make_purchase_with_source("C", "mail"),
        make_purchase_with_source("D", "ads"),
    ]
    orders = [order(key, browser="open") for key in "ABC"] + [
        order("D", browser="other"),
        order("lost", "1.00", browser="open"),
        order("blocked", "500.01", browser="strict"),
        order("voided", "7.00", "voided", browser="open"),
        order("", "9.00", browser="open"),
    ]
    data_dir = append_table_files(tmp_path, web_events=purchases, ledger_orders=orders)
    report_df = reports.suppression_adjusted_revenue(spark, data_dir).drop(
        "medium", "campaign"
    )
    # The $1.00 order is split 1:2 by its browser's channel mix. The blocked browser has no
    # tracked orders, so its revenue falls back to the overall 2:2 mix.
    assert collect_sorted_tuples(report_df) == [
        ("ads", 2, 20, Decimal("250.33")),
        ("mail", 2, 20, Decimal("250.68")),
    ]


def test_revenue_falls_back_to_default_channel_without_tracked_orders(spark, tmp_path):
    data_dir = append_table_files(
        tmp_path, web_events=[], ledger_orders=[order("A", "500.00")]
    )
    report_df = reports.suppression_adjusted_revenue(spark, data_dir)
    assert collect_sorted_tuples(report_df) == [
        ("direct", "none", "not set", 0, 0, 500)
    ]


def test_unreported_refunds(spark, tmp_path):
    purchases = [make_purchase(key, 8) for key in ("A", "A", "B", "C", "", "")]
    refund = event("refund", params={"transaction_id": "B"})
    orders = [order(key, status="refunded") for key in ("A", "B", "D", "")] + [
        order("C")
    ]
    data_dir = append_table_files(
        tmp_path, web_events=[*purchases, refund], ledger_orders=orders
    )
    assert collect_sorted_tuples(detection.unreported_refunds(spark, data_dir)) == [
        ("A", 2, 16, 10)
    ]


def test_duplicate_fire_causes(spark, tmp_path):
    duplicate_purchases = [
        make_purchase("A", 5, seconds) for seconds in (0, 0, 60, DAY)
    ]
    data_dir = append_table_files(
        tmp_path,
        web_events=[
            *duplicate_purchases,
            make_purchase("B", 7),
            *[make_purchase("", 9)] * 2,
        ],
    )
    assert collect_sorted_tuples(detection.duplicate_fire_causes(spark, data_dir)) == [
        (date(2021, 1, 5), 4, 1, 5, 1, 5),
        (date(2021, 1, 6), 1, 0, 0, 1, 5),
    ]


def test_consent_conflicts(spark, tmp_path):
    denied = {"ad_storage": "denied", "received": 1}
    hits = [hit(1, "A", "browser"), hit(2, "A", **denied), hit(2, "A", **denied)]
    hits += [
        hit(3, "B", ad_storage=None),
        hit(4, "B", "browser"),
        hit(5, "C"),
        hit(6, "C"),
    ]
    assert collect_sorted_tuples(
        collection.consent_conflicts(spark, append_table_files(tmp_path, tag_hits=hits))
    ) == [
        (f"purchase_A_{epoch_micros_at(0)}", 1, 1, "browser", True),
        (f"purchase_B_{epoch_micros_at(0)}", 1, 1, "server", False),
    ]


def test_point_in_time_report_excludes_later_data(spark, tmp_path):
    purchases = [
        make_purchase_with_source("A", "ads", 10),
        make_purchase_with_source("B", "ads", 30, DAY),
    ]
    updates = [
        message(1, "A"),
        message(2, "A", "refunded", DAY),
        message(3, "B", seconds=DAY),
    ]
    data_dir = append_table_files(tmp_path, web_events=purchases, order_updates=updates)
    before_df, after_df = (
        reports.channel_health_as_of(spark, data_dir, moment=timestamp_at(s))
        for s in (HOUR, DAY)
    )
    assert [row[3:] for row in collect_sorted_tuples(before_df)] == [(1, 10, 1, 0, 0)]
    assert [row[3:] for row in collect_sorted_tuples(after_df)] == [(2, 40, 1, 10, 25)]


def test_channel_report_retracts_day_that_fails_quality_gate(spark, tmp_path):
    def append_and_run(**tables):
        reports.gated_channel_report(
            spark, append_table_files(tmp_path, **tables), f"{tmp_path}/out"
        )
        return read_output_rows(spark, tmp_path, "headline")

    purchases = [
        make_purchase_with_source("A", "ads", 10),
        make_purchase_with_source("B", "ads", 30),
        make_purchase_with_source("C", "mail", 60, DAY),
    ]
    orders = [
        order("A", status="voided"),
        order("B"),
        order("C", seconds=DAY),
        order(None),
    ]
    assert append_and_run(web_events=purchases, ledger_orders=orders) == [
        (0, 3, 100, 2, 10, 10)
    ]
    assert append_and_run(ledger_orders=[order("D", seconds=DAY)]) == [
        (1, 2, 40, 1, 10, 25)
    ]
    assert read_output_rows(spark, tmp_path, "failing_days") == [
        (date(2021, 1, 6), 1, 2)
    ]
    columns = ("source", "withheld_purchases", "ga4_reported_revenue")
    channels = read_output_rows(spark, tmp_path, "channel_report", *columns)
    assert channels == [("ads", 0, 40), ("mail", 1, None)]


def test_local_time_stream_matches_after_clock_offset_correction(spark, tmp_path):
    local_time_purchases = [
        make_purchase(key, 1, -5 * HOUR, stream_id=2) for key in "BC"
    ]
    purchases = [
        make_purchase("A"),
        *local_time_purchases,
        make_purchase("D", stream_id=2),
        make_purchase("E", stream_id=3),
    ]
    data_dir = append_table_files(
        tmp_path, web_events=purchases, ledger_orders=[order(key) for key in "ABCD"]
    )
    reconciled_df = matching.reconcile_corrected_clocks(
        spark, data_dir, f"{tmp_path}/out"
    )
    assert collect_sorted_tuples(
        reconciled_df, "transaction_id", "order_id", "corrected_at", "mode", "rescued"
    ) == [
        (None, "D", None, "FM-01", False),
        ("A", "A", timestamp_at(0), "verified", False),
        ("B", "B", timestamp_at(0), "verified", True),
        ("C", "C", timestamp_at(0), "verified", True),
        ("D", None, timestamp_at(5 * HOUR), "FM-05", False),
        ("E", None, timestamp_at(0), "FM-05", False),
    ]
    offsets = read_output_rows(
        spark, tmp_path, "clock_offsets", "stream_id", "offset_hours"
    )
    assert offsets == [(1, 0), (2, 5), (3, 0)]


def test_attribution_is_recovered_from_url_then_last_touch_then_referrer(
    spark, tmp_path
):
    tagged_url = {"page_location": "https://shop.example/?utm_source=mail"}
    paid_referrer = {"page_referrer": "https://ads.example/"}
    direct_source = {"source": "(direct)"}
    events = [
        make_purchase(
            "A",
            1,
            params=tagged_url | paid_referrer,
            visitor="a",
            traffic_source=direct_source,
        ),
        event(seconds=-DAY, visitor="b", params=tagged_url),
        make_purchase(
            "B", 2, params=paid_referrer, visitor="b", traffic_source=direct_source
        ),
        event(seconds=-31 * DAY, visitor="c", params=tagged_url),
        make_purchase(
            "C", 4, params=paid_referrer, visitor="c", traffic_source=direct_source
        ),
        make_purchase("D", 8, params=paid_referrer, visitor=None),
        make_purchase("E", 16, params={"utm_source": "ads", **tagged_url}, visitor="e"),
    ]
    data_dir = append_table_files(
        tmp_path, web_events=events, paid_referrers=[("ads.example", "ads")]
    )
    report_df = attribution.recovered_channel_revenue(spark, data_dir)
    assert collect_sorted_tuples(report_df.drop("medium", "campaign")) == [
        ("ads", 1, 2, 16, 20, 4, 0),
        ("direct", 4, 1, 15, 8, 0, 7),
        ("mail", 0, 2, 0, 3, 3, 0),
    ]


def test_discrepancy_cases_open_and_close_as_updates_arrive(spark, tmp_path):
    purchases = [
        make_purchase("A"),
        make_purchase(""),
        make_purchase("C", event_date="20210230"),
    ]
    updates = [
        message(1, "A", seconds=2 * DAY),
        message(2, "A", "voided", 3 * DAY),
        message(3, "B"),
    ]
    updates.append(message(4, "A", "paid", HOUR, received_at=timestamp_at(9 * DAY)))
    intraday_purchases = [make_purchase("B", seconds=DAY)]
    data_dir = append_table_files(
        tmp_path,
        web_events=purchases,
        intraday_events=intraday_purchases,
        order_updates=updates,
    )
    for _ in range(2):
        detection.discrepancy_cases(spark, data_dir, f"{tmp_path}/out")
    assert read_output_rows(spark, tmp_path, "cases") == [
        ("A", date(2021, 1, 5), "FM-05", date(2021, 1, 7), "verified", 2),
        ("A", date(2021, 1, 8), "FM-03", None, None, 6),
        ("B", date(2021, 1, 5), "FM-01", date(2021, 1, 6), "verified", 1),
    ]


def test_conversion_is_retracted_when_order_is_reversed(spark, tmp_path):
    def append_and_run(**tables):
        collection.verified_conversion_feed(
            spark, append_table_files(tmp_path, **tables), f"{tmp_path}/out"
        )
        return read_output_rows(spark, tmp_path, "conversions")

    orders = [order("A"), order("B", "0.00"), order("C"), order("D"), order("")]
    hits = [
        hit(1, ad_storage=None),
        hit(2, seconds=5),
        hit(3, "D", ad_storage=None),
        hit(4, ""),
    ]
    price_updates = [message(1, "A", total_price="8.50")]
    assert append_and_run(
        ledger_orders=orders, tag_hits=hits, order_updates=price_updates
    ) == [("A", f"purchase_A_{epoch_micros_at(5)}", timestamp_at(5), Decimal("8.50"))]
    assert append_and_run(order_updates=[message(2, "A", "refunded", 60)]) == []
    expected_reasons = [
        ("A", "reversed"),
        ("B", "unpriced"),
        ("C", "untracked"),
        ("D", "no_consent"),
    ]
    assert read_output_rows(spark, tmp_path, "held_back") == expected_reasons


def test_warehouse_load_is_atomic_across_sessions(spark, tmp_path):
    def query_revenue_leak() -> list[tuple]:
        return collect_sorted_tuples(
            reader_session.sql("SELECT phantom_revenue_leak FROM shop.channel_health")
        )

    warehouse = Warehouse(spark, "shop", str(tmp_path))
    reader_session = spark.newSession()
    purchases_df = stage_purchases(
        make_df(spark, "web_events", [make_purchase("A", 5)])
    )
    voided_df = make_df(spark, "ledger_orders", [order("A", status="voided")])
    warehouse.load(purchases_df, make_df(spark, "ledger_orders", [order("A")]))
    assert query_revenue_leak() == [(0,)]
    with pytest.raises(Exception, match="on purpose"):
        warehouse.load(
            purchases_df.limit(0), voided_df.filter(raise_error("on purpose").isNull())
        )
    assert (
        query_revenue_leak() == [(0,)]
        and reader_session.table("shop.purchases").count() == 1
    )
    warehouse.load(purchases_df, voided_df)
    assert query_revenue_leak() == [(5,)]
    assert spark.catalog.getTable("shop.channel_health").tableType == "VIEW"


def test_catalog_views_match_reference_queries(spark, awkward_dir, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS lasting")
    reconciliation.classify_integrity(
        spark, awkward_dir, str(tmp_path), view_prefix="lasting."
    )
    classified_df = spark.table("lasting.classified_orders")
    assert_tables_equal(
        classified_df, run_reference_query("classify_integrity", awkward_dir)
    )
    assert_tables_equal(
        spark.table("lasting.channel_health"),
        run_reference_query("channel_health", awkward_dir),
    )
