"""Tests for graph operators on long chains, cycles and high-degree nodes."""

import random

from ledgerlens.operators.identity import (
    connected_components,
    stitch_visitor_identities,
)
from ledgerlens.operators.redirects import trace_redirect_chains
from tests.rows import make_df, hit, order, collect_sorted_tuples


def test_redirect_tracing_distinguishes_long_chains_from_cycles(spark):
    chain = [(f"/a{n}", f"/a{n + 1}", n not in (300, 500)) for n in range(600)]
    cycle = [(f"/b{n}", f"/b{(n + 1) % 700}", True) for n in range(700)]
    redirects_df = make_df(
        spark,
        "url_redirects",
        [*chain, *cycle, ("/into", "/b3", False), ("/self", "/self", None)],
    )
    traces_by_path = {
        path: rest
        for path, *rest in collect_sorted_tuples(trace_redirect_chains(redirects_df))
    }
    for n in range(600):
        stripped_at = "/a300" if n <= 300 else "/a500" if n <= 500 else None
        assert traces_by_path.pop(f"/a{n}") == [False, "/a600", 600 - n, stripped_at]
    assert list(traces_by_path.values()) == [[True, None, None, None]] * 702


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(6)
    edges = [(f"p{n}", f"p{n + 1}") for n in range(500)] + [
        ("hub", f"s{n}") for n in range(500)
    ]
    edges += [(f"r{rng.randrange(300)}", f"q{rng.randrange(300)}") for _ in range(280)]
    expected: list[set] = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in expected if nodes & edge]
        expected = [nodes for nodes in expected if not nodes & edge] + [
            edge.union(*overlapping)
        ]

    actual: dict[str, list] = {}
    for node, component in collect_sorted_tuples(
        connected_components(make_df(spark, "a string, b string", edges))
    ):
        actual.setdefault(component, []).append(node)
    assert sorted(actual.values()) == sorted(map(sorted, expected))


def test_identity_stitching_ignores_shared_visitors_guests_and_placeholder_ids(spark):
    def make_visitor_hit(visitor_id, cookie_id=None, transaction_id=None):
        return hit(
            0, transaction_id, user_pseudo_id=visitor_id, server_cookie_id=cookie_id
        )

    hits = [
        make_visitor_hit("a", "k1"),
        make_visitor_hit("b", "k1", "T1"),
        make_visitor_hit("c", None, "T2"),
        make_visitor_hit("d", "k2", "guest"),
    ]
    hits += [
        make_visitor_hit("e", None, "guest"),
        make_visitor_hit("f", None, ""),
        *[make_visitor_hit("kiosk", f"k{n}") for n in range(6)],
    ]
    orders = [order(order_id, customer_id=1) for order_id in ("T1", "T2", "")]
    orders += [order("T2", customer_id=2), order("guest")]
    stitched_df = stitch_visitor_identities(
        make_df(spark, "tag_hits", hits), make_df(spark, "ledger_orders", orders)
    )
    assert collect_sorted_tuples(stitched_df) == [
        *[(visitor_id, "a", 3, 2, False) for visitor_id in "abc"],
        *[(visitor_id, visitor_id, 1, 0, False) for visitor_id in "def"],
        ("kiosk", "kiosk", 1, 0, True),
    ]
