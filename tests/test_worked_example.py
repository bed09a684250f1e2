"""Test reconciliation of eight purchases and eight orders against hand-calculated results."""

from decimal import Decimal

import pytest

from ledgerlens import rules
from ledgerlens.operators import balances, channels, detectors, monitoring, reconcile
from ledgerlens.operators.staging import stage_purchases
from ledgerlens.sources.scratch import stash
from tests.rows import make_df, order, make_purchase, collect_sorted_tuples

SALE_PARAMS = {"utm_source": "search", "utm_medium": "cpc", "utm_campaign": "sale"}
PROMO_PARAMS = {"utm_source": "mail", "utm_medium": "email", "utm_campaign": "promo"}
DIRECT_PARAMS = {"source": "(direct)"}


@pytest.fixture(scope="module")
def purchases(spark):
    events = [
        make_purchase("A", 100, params=SALE_PARAMS),
        make_purchase("B", 50, params=SALE_PARAMS),
        make_purchase(
            "C",
            30,
            params={"page_referrer": "https://search.example/"},
            traffic_source=DIRECT_PARAMS,
        ),
        make_purchase("C", 30, 30, traffic_source=DIRECT_PARAMS),
        make_purchase("D", traffic_source=DIRECT_PARAMS),
        make_purchase("E", 20, params={"utm_source": "(not set)"}),
        make_purchase("F", 40, params=SALE_PARAMS),
        make_purchase("G", params=PROMO_PARAMS),
    ]
    return stage_purchases(
        make_df(spark, "web_events", events), detectors.REFERRER_PARAM
    )


@pytest.fixture(scope="module")
def ledger(spark):
    orders = [
        order("A", "100.00", "paid", 300.9),
        order("B", "50.00", "refunded", 301),
        order("C", "30.00", "paid", 10),
        order("D", "75.50"),
        order("F", "42.25", "pending", gateway="card"),
        order("G", "60.00", "cancelled"),
        order("H", "15.00", "voided"),
        order(None, "9.99"),
    ]
    return make_df(spark, "ledger_orders", orders)


@pytest.fixture(scope="module")
def reconciled(purchases, ledger):
    return stash(reconcile.reconcile(purchases, ledger, carry=["gateway"]))


@pytest.fixture(scope="module")
def classified(reconciled):
    return reconcile.classify_integrity(reconciled)


def test_assigns_join_bucket_integrity_status_and_revenue_delta(classified):
    id_columns = ("ga4_transaction_id", "shopify_order_id")
    status = rules.INTEGRITY_STATUS
    assert collect_sorted_tuples(
        classified, *id_columns, "join_bucket", "integrity_status", "revenue_delta"
    ) == [
        (None, None, "neither", status["verified"], Decimal("9.99")),
        (None, "H", "shopify_only", status["FM-01"], 15),
        ("A", "A", "both", status["verified"], 0),
        ("B", "B", "both", status["FM-03"], 0),
        ("C", "C", "both", status["verified"], 0),
        ("C", "C", "both", status["verified"], 0),
        ("D", "D", "both", status["verified"], Decimal("75.50")),
        ("E", None, "ga4_only", status["FM-05"], -20),
        ("F", "F", "both", status["verified"], Decimal("2.25")),
        ("G", "G", "both", status["FM-03"], 60),
    ]


def test_passthrough_columns_follow_standard_columns(classified):
    assert classified.columns == [*reconcile.CLASSIFIED_COLUMNS, "gateway"]
    assert collect_sorted_tuples(
        classified.dropna(subset="gateway"), "shopify_order_id"
    ) == [("F",)]


def test_reversed_statuses_are_configurable(reconciled):
    df = reconcile.classify_integrity(reconciled, ["pending"])
    assert collect_sorted_tuples(
        df.filter("integrity_status LIKE 'FM-03%'"), "shopify_order_id"
    ) == [("F",)]


def test_channels_are_ranked_by_revenue_leakage(classified):
    ranked = channels.rank_channels(channels.channel_health(classified))
    assert [tuple(row) for row in ranked.collect()] == [
        ("search", "cpc", "sale", 3, 190, 2, 50, 26.32, 1),
        ("(not set)", "none", "not set", 1, 20, 0, 0, 0.0, 2),
        ("direct", "none", "not set", 2, 60, 4, 0, 0.0, 3),
    ]


def test_detectors_return_expected_rows(spark, purchases, ledger):
    def concat_ids(df):
        return "".join(key for key, in collect_sorted_tuples(df, df.columns[0]))

    paid_referrers = make_df(spark, "paid_referrers", [("search.example", "search")])
    assert concat_ids(detectors.find_suppressed_orders(purchases, ledger)) == "H"
    assert (
        concat_ids(detectors.find_cross_domain_dropoffs(purchases, paid_referrers))
        == "C"
    )
    assert concat_ids(detectors.find_phantom_purchases(purchases, ledger)) == "BG"
    assert concat_ids(detectors.find_unattributed_purchases(purchases)) == "CCDE"
    assert (
        concat_ids(detectors.find_unattributed_purchases(purchases, ["page_referrer"]))
        == "ABCDEFG"
    )
    assert concat_ids(detectors.find_orphan_purchases(purchases, ledger)) == "E"
    assert collect_sorted_tuples(detectors.duplicate_fires(purchases)) == [("C", 2)]


def test_match_window_includes_300_point_9_seconds_and_excludes_301(purchases, ledger):
    matched = reconcile.reconcile_within(purchases, ledger).filter(
        "join_bucket = 'both'"
    )
    lags = collect_sorted_tuples(matched, "ga4_transaction_id", "lag_seconds")
    assert lags == [("A", 300), ("C", -20), ("C", 10), ("D", 0), ("F", 0), ("G", 0)]


def test_summary_metrics(purchases, ledger, classified):
    assert collect_sorted_tuples(channels.compute_phantom_exposure(classified)) == [
        (6, 270, 6, 50, 18.52)
    ]
    assert collect_sorted_tuples(
        monitoring.evaluate_divergence_gate(purchases, ledger)
    ) == [(8, 7, 14.29, True, False)]
    assert collect_sorted_tuples(
        balances.check_order_count_balance(purchases, ledger)
    ) == [(7, 5, 2, 1, -1, False)]
    shares = collect_sorted_tuples(
        balances.summarize_integrity(classified), "row_count", "share_pct"
    )
    assert shares == [(1, 10.0), (1, 10.0), (2, 20.0), (6, 60.0)]
    grand_total = balances.compute_revenue_balance(classified).filter("is_total")
    assert collect_sorted_tuples(grand_total, "row_count", "revenue_delta") == [
        (10, Decimal("142.74"))
    ]


@pytest.mark.parametrize(
    "count, alert", [(102, False), (98, False), (103, True), (97, True)]
)
def test_divergence_alerts_only_above_two_percent(spark, count, alert):
    staged_purchases = stage_purchases(
        make_df(spark, "web_events", [make_purchase("A")] * count)
    )
    orders = make_df(spark, "ledger_orders", [order("A")] * 100)
    assert (
        monitoring.evaluate_divergence_gate(staged_purchases, orders).first().alert
        is alert
    )
