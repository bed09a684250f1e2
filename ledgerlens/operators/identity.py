"""Identity resolution: stitch together visitor ids that were split by cookie expiry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ledgerlens import rules
from ledgerlens.functions.amounts import total
from ledgerlens.operators.skew import skew_lookup_join
from ledgerlens.sources.scratch import stash, materialize_with_counts

MAX_COOKIES_PER_VISITOR = 5

_VISITOR_ID_COLUMN = "user_pseudo_id"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` connected to another by an edge ``(a, b)``.

    Each iteration merges every node into the lowest-hash node within two hops, then continues on
    the contracted graph. A star collapses in one iteration, and because nodes are rehashed each
    time, even a long path takes only O(log n) (local contraction: Łącki, Mirrokni and
    Włodarczyk, 2018).
    """
    levels: list[tuple[DataFrame, int]] = []
    edges, edge_counts = materialize_with_counts(edges.filter(col("a") != col("b")))
    while edge_counts["rows"] or not levels:
        mapping, level_size = materialize_with_counts(
            _find_merge_targets(edges, edge_counts["rows"], seed=len(levels))
        )
        levels.append((mapping, level_size["rows"]))
        for endpoint in ("a", "b"):
            edges = _remap_nodes(edges, endpoint, *levels[-1])
        contracted = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges, edge_counts = materialize_with_counts(
            contracted.filter(col("a") != col("b")).distinct()
        )

    # Propagate labels back from the smallest graph so each level's nodes are joined only once.
    components, row_count = levels.pop()
    while levels:
        mapping, level_size = levels.pop()
        components = _remap_nodes(mapping, "component", components, row_count)
        row_count = level_size
    return components


def _find_merge_targets(edges: DataFrame, edge_count: int, seed: int) -> DataFrame:
    def hash_rank(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("hash"), col(node_col).alias("node")
        )

    symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
    one_hop_min = symmetric_edges.groupBy("b").agg(
        F.min(least(hash_rank("a"), hash_rank("b"))).alias("lowest")
    )
    return (
        skew_lookup_join(symmetric_edges, one_hop_min, ["b"], fact_count=2 * edge_count)
        .groupBy(col("a").alias("node"))
        .agg(F.min("lowest")["node"].alias("component"))
    )


def _remap_nodes(
    df: DataFrame, column: str, mapping: DataFrame, row_count: int
) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    targets = mapping.select(
        col("node").alias(column), col("component").alias("_target")
    )
    joined = skew_lookup_join(df, targets, [column], fact_count=row_count)
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")


def stitch_visitor_identities(
    hits: DataFrame, ledger: DataFrame, max_cookies: int = MAX_COOKIES_PER_VISITOR
) -> DataFrame:
    """Assign one identity to all visitors connected by server cookies or customers.

    A visitor id with more than ``max_cookies`` server cookies is treated as shared between people
    and creates no edges. Visitors with the same cookie, order or customer are linked to the group's
    minimum visitor id, which keeps isolated visitors out of the graph and avoids all-pairs edges.
    """
    identifiers = hits.select(_VISITOR_ID_COLUMN, "server_cookie_id", "transaction_id")
    visitor_keys = stash(identifiers.dropna(subset=_VISITOR_ID_COLUMN).distinct())
    is_shared = count_distinct("server_cookie_id") > max_cookies
    visitors, counts = materialize_with_counts(
        visitor_keys.groupBy(_VISITOR_ID_COLUMN).agg(is_shared.alias("is_shared")),
        shared=col("is_shared"),
    )
    unshared_keys = skew_lookup_join(
        visitor_keys,
        visitors.filter("is_shared"),
        [_VISITOR_ID_COLUMN],
        "left_anti",
        counts["shared"],
    )
    order_edges, customer_visitors = _link_visitors_by_order(unshared_keys, ledger)
    components = connected_components(
        order_edges.union(
            _build_visitor_edges(unshared_keys, "server_cookie_id")
        ).union(_build_visitor_edges(customer_visitors, "customer_id"))
    )

    # Count each customer once, under its minimum visitor id; all its visitors share one identity.
    min_visitor_ids = customer_visitors.groupBy("customer_id").agg(
        F.min(_VISITOR_ID_COLUMN).alias(_VISITOR_ID_COLUMN)
    )
    members = stash(
        visitors.join(
            min_visitor_ids.groupBy(_VISITOR_ID_COLUMN).count(),
            _VISITOR_ID_COLUMN,
            "left",
        )
        .join(
            components.withColumnRenamed("node", _VISITOR_ID_COLUMN),
            _VISITOR_ID_COLUMN,
            "left",
        )
        .withColumn("component", coalesce("component", _VISITOR_ID_COLUMN))
    )
    identities = members.groupBy("component").agg(
        F.min(_VISITOR_ID_COLUMN).alias("identity_id"),
        count("*").alias("visitors"),
        total("count").alias("customers"),
    )
    return skew_lookup_join(members, identities, ["component"]).select(
        _VISITOR_ID_COLUMN, "identity_id", "visitors", "customers", "is_shared"
    )


def _build_visitor_edges(visitor_keys: DataFrame, key_col: str) -> DataFrame:
    """Build an edge from each visitor to the minimum visitor id with the same ``key_col`` value."""
    members = visitor_keys.select(key_col, col(_VISITOR_ID_COLUMN).alias("a")).dropna()
    groups = members.groupBy(key_col).agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    multi_visitor_groups = groups.filter(col("b") != col("last"))
    return skew_lookup_join(members, multi_visitor_groups, [key_col], "inner").select(
        "a", "b"
    )


def _link_visitors_by_order(
    visitor_keys: DataFrame, ledger: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """For orders with a customer, return visitor edges and (customer, minimum visitor id) rows."""
    order_key = "transaction_id"
    order_customers = ledger.select(
        col("order_id").alias(order_key), "customer_id"
    ).dropna()
    order_customers = order_customers.filter(
        ~col(order_key).isin(*rules.PLACEHOLDER_IDS)
    )
    order_visitors = visitor_keys.select(order_key, _VISITOR_ID_COLUMN).dropna()
    order_visitors = stash(
        skew_lookup_join(
            order_visitors,
            order_customers.select(order_key).distinct(),
            [order_key],
            "left_semi",
        )
    )
    min_visitor_ids = order_visitors.groupBy(order_key).agg(
        F.min(_VISITOR_ID_COLUMN).alias(_VISITOR_ID_COLUMN)
    )
    return _build_visitor_edges(order_visitors, order_key), stash(
        skew_lookup_join(order_customers, min_visitor_ids, [order_key], "inner")
    )
