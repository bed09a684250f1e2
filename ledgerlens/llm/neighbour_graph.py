"""Build a nearest-neighbour graph over vectors by NN-descent (Dong, Charikar and Li, 2011).

Each node's neighbour list is initialized with the nearest nodes in a random sample. Each round then
self-joins the graph: a node's forward and reverse neighbours are compared with each other (the
local join), and each keeps any candidates that are closer than its current neighbours.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from ledgerlens.llm.batches import Fields, add_worker_columns, rebatch_by_key
from ledgerlens.llm.ragged import Ragged, index_in_run, run_starts
from ledgerlens.sources.scratch import drop_materialized, stash, materialize_with_counts

DEGREE = 32
CONVERGENCE_THRESHOLD = 0.2
MAX_ROUNDS = 30

_EDGE_DTYPE = np.dtype([("node", "<i8"), ("distance", "<f4")])
_ADJACENCY_SCHEMA = "node long, code binary, links binary, neighbours array<long>, reach float, changed int"
_CANDIDATES_PER_LOCAL_JOIN = 6
_LOCAL_JOINS_PER_EDGE = 4
_RANDOM_GROUPINGS = 2
_LONG_RANGE_EDGES = 4
_NUM_ENTRY_POINTS = 256


@dataclass(frozen=True)
class NeighbourGraph:
    """Materialized graph tables. Rows with the same vector share a node, keyed by the vector's hash.

    ``rows`` has ``id``, ``vector``, ``node`` and ``code``; ``nodes`` has ``node`` and ``code``;
    ``edges`` has ``node`` and ``neighbours``. ``entries`` lists the entry points for a search.
    """

    rows: DataFrame
    nodes: DataFrame
    edges: DataFrame
    entries: list[int]


def build_graph(
    vectors: DataFrame,
    degree: int = DEGREE,
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
    convergence_threshold: float = CONVERGENCE_THRESHOLD,
    max_rounds: int = MAX_ROUNDS,
) -> NeighbourGraph:
    """Index the rows of :func:`prepare_vectors` by cosine, with ``degree`` neighbours per node.

    Iteration stops when the fraction of edges replaced in a round is below
    ``convergence_threshold``. Reverse edges are then added for search, along with a few of the
    initial random edges so that a search can escape otherwise disconnected clusters.
    """
    rows = stash(prepare_vectors(vectors, id_col, embedding_col))
    nodes, counts = materialize_with_counts(
        rows.select("node", "code").dropDuplicates(["node"])
    )
    num_groups = max(counts["rows"] // (degree + degree // 2), 1)
    hubs = [
        pmod(xxhash64("node", lit(turn)), lit(num_groups)) + turn * num_groups
        for turn in range(_RANDOM_GROUPINGS)
    ]
    empty_adjacency = nodes.withColumns(
        {"links": lit(b""), "reach": lit(np.inf).cast("float")}
    )
    random_groups = empty_adjacency.withColumn(
        "hub", explode(array(*hubs))
    ).repartition("hub")
    adjacency = initial_adjacency = stash(
        _refine_neighbour_lists(empty_adjacency, random_groups, degree, offers=degree)
    )

    for turn in range(max_rounds):
        prev_adjacency = adjacency
        join_groups = _build_local_join_groups(adjacency, degree, turn)
        adjacency = stash(
            _refine_neighbour_lists(
                adjacency, join_groups, degree, _CANDIDATES_PER_LOCAL_JOIN
            )
        )
        if prev_adjacency is not initial_adjacency:
            drop_materialized(prev_adjacency)
        if (
            adjacency.agg(avg("changed")).first()[0] or 0
        ) < convergence_threshold * degree:
            break

    long_range = initial_adjacency.withColumn(
        "neighbours", F.slice("neighbours", 1, _LONG_RANGE_EDGES)
    )
    incoming = adjacency.select(explode("neighbours").alias("hub"), "node")
    edge_pairs = _sample_hub_neighbours(
        _outgoing_edges(adjacency), incoming, degree, turn=0
    ).union(_outgoing_edges(long_range))
    edges = stash(
        edge_pairs.groupBy("hub").agg(collect_set("node")).toDF("node", "neighbours")
    )
    drop_materialized(*{initial_adjacency, adjacency})
    entry_points = [
        row.node for row in nodes.select("node").orderBy("node").take(_NUM_ENTRY_POINTS)
    ]
    return NeighbourGraph(rows, nodes, edges, entry_points)


def prepare_vectors(vectors: DataFrame, id_col: str, embedding_col: str) -> DataFrame:
    """Return ``id``, ``vector``, ``node`` and ``code``, the L2-normalized vector in half precision.

    Rows are dropped if the id or the vector is null, or if the vector is zero or has a null or
    non-finite component. Shorter vectors are treated as zero-padded.
    """
    vector = col(embedding_col).cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < np.inf, lit(False)))
    is_valid = col(id_col).isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    valid_df = vectors.filter(is_valid).select(
        col(id_col).alias("id"), vector.alias("vector")
    )
    hashed_df = valid_df.withColumn("node", xxhash64("vector"))
    return add_worker_columns(hashed_df, col("vector"), "code binary", _directions)


def to_matrix(codes: pa.Array) -> np.ndarray:
    """Decode codes into a matrix with one row each, zero-padded to the longest vector."""
    vectors = Ragged.from_binary(codes, np.float16)
    mask = np.arange(vectors.lengths.max()) < vectors.lengths[:, None]
    matrix = np.zeros(mask.shape, np.float32)
    matrix[mask] = vectors.values
    return matrix


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Column | str, n: int
) -> DataFrame:
    """Return the first ``n`` rows per group. Spark applies the limit per task before shuffling."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n).drop("rank")


def _directions(parts: Iterator[pa.Array]) -> Iterator[Fields]:
    for vectors in map(Ragged.from_list_array, parts):
        norms = np.hypot.reduceat(abs(vectors.values), vectors.offsets[:-1])
        normalized = (vectors.values / norms[vectors.owners]).astype(np.float16)
        yield {"code": Ragged(normalized, vectors.offsets).to_binary()}


def _outgoing_edges(adjacency: DataFrame) -> DataFrame:
    return adjacency.select(
        col("node").alias("hub"), explode("neighbours").alias("node")
    )


def _edge_sampling_hash(turn: int) -> Column:
    return xxhash64("hub", "node", lit(turn))


def _sample_hub_neighbours(
    outgoing: DataFrame, incoming: DataFrame, degree: int, turn: int
) -> DataFrame:
    """Return all outgoing edges and a sample of the incoming edges for each ``hub``."""
    edges = outgoing.unionByName(
        incoming.withColumn("draw", _edge_sampling_hash(turn)), allowMissingColumns=True
    )
    return top_n_per_group(edges, "hub", asc_nulls_first("draw"), 2 * degree).drop(
        "draw"
    )


def _build_local_join_groups(adjacency: DataFrame, degree: int, turn: int) -> DataFrame:
    """Return each hub's neighbours with their ``code`` and ``reach`` (candidate distance cutoff).

    As in standard NN-descent, reverse edges are resampled in each round. This limits skew: a node
    with a high in-degree neither has a larger group nor appears in many more groups than others.
    """
    sampled_edges = top_n_per_group(
        _outgoing_edges(adjacency),
        "node",
        _edge_sampling_hash(turn),
        _LOCAL_JOINS_PER_EDGE * degree,
    )
    outgoing = sampled_edges.join(adjacency.select("node", "code", "reach"), "node")
    incoming = adjacency.select(
        explode("neighbours").alias("hub"), "node", "code", "reach"
    )
    return _sample_hub_neighbours(outgoing, incoming, degree, turn)


def _refine_neighbour_lists(
    adjacency: DataFrame, join_groups: DataFrame, degree: int, offers: int
) -> DataFrame:
    """Update the neighbour lists from local joins. ``join_groups`` must be partitioned by hub."""
    members = join_groups.select("hub", "node", "code", "reach").sortWithinPartitions(
        "hub"
    )
    candidates = members.mapInArrow(
        partial(_local_join, offers), "node long, links binary"
    )
    combined = adjacency.select("node", "code", "links").unionByName(
        candidates, allowMissingColumns=True
    )
    by_node = combined.repartition("node").sortWithinPartitions("node")
    return by_node.mapInArrow(partial(_merge_candidates, degree), _ADJACENCY_SCHEMA)


def _local_join(
    offers: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node's ``offers`` nearest candidates within a hub, if closer than its ``reach``."""
    for batch in rebatch_by_key(batches, "hub"):
        position = index_in_run(batch["hub"].to_numpy())
        hub = np.cumsum(position == 0) - 1
        codes = to_matrix(batch["code"])
        shape = (hub[-1] + 1, position.max() + 1)
        nodes = np.zeros(shape, np.int64)
        points = np.zeros((*shape, codes.shape[1]), np.float32)
        squared_norms = np.full(shape, np.inf, np.float32)
        # Centre each group on its first member so small distances are not lost to rounding.
        codes -= codes[position == 0][hub]
        nodes[hub, position], points[hub, position] = batch["node"].to_numpy(), codes
        squared_norms[hub, position] = np.einsum("ij,ij->i", codes, codes)

        candidates = nodes[hub]
        dot_products = (points @ points.transpose(0, 2, 1))[hub, position]
        distances = (
            squared_norms[hub] + squared_norms[hub, position, None] - 2 * dot_products
        )
        distances[candidates == nodes[hub, position, None]] = np.inf
        cutoff = np.sort(distances, axis=1)[:, min(offers, shape[1]) - 1]
        max_distance = np.nextafter(batch["reach"].to_numpy(), -np.inf)
        src, dst = np.nonzero(distances <= np.minimum(cutoff, max_distance)[:, None])

        edges = np.rec.fromarrays(
            [candidates[src, dst], distances[src, dst]], _EDGE_DTYPE
        )
        starts = run_starts(src)
        packed = (
            Ragged(edges, np.append(starts, len(edges))).to_binary().cast(pa.binary())
        )
        yield pa.record_batch(
            {"node": batch["node"].take(src[starts]), "links": packed}
        )


def _merge_candidates(
    degree: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge candidate edges into each node's current list (its only row with a non-null code)."""
    for batch in rebatch_by_key(batches, "node"):
        is_current = batch["code"].is_valid().to_numpy(zero_copy_only=False)
        node_index = np.cumsum(index_in_run(batch["node"].to_numpy()) == 0) - 1
        edge_lists = Ragged.from_binary(batch["links"], _EDGE_DTYPE)
        edges = edge_lists.values
        src = np.repeat(node_index, edge_lists.lengths)
        is_new = np.repeat(~is_current, edge_lists.lengths)

        dst = pa.array(edges["node"]).dictionary_encode().indices.to_numpy()
        edge_keys = src << 32 | dst
        order = (edge_keys << 1 | is_new).argsort()
        starts = run_starts(edge_keys[order])
        distance = np.minimum.reduceat(edges["distance"][order], starts).clip(min=0)
        order = order[starts]
        # Non-negative floats sort in the same order as their bit patterns.
        nearest = np.lexsort(
            [edges["node"][order], src[order] << 32 | distance.view(np.int32)]
        )
        nearest = nearest[index_in_run(src[order][nearest]) < degree]
        selected = order[nearest]
        distance = distance[nearest]

        sizes = np.bincount(src[selected], minlength=node_index[-1] + 1)
        neighbours = edges["node"][selected]
        merged = Ragged.from_lengths(
            np.rec.fromarrays([neighbours, distance], _EDGE_DTYPE), sizes
        )
        max_distance = np.full(len(merged), np.inf, np.float32)
        max_distance[sizes == degree] = distance[
            merged.offsets[1:][sizes == degree] - 1
        ]
        yield pa.record_batch(
            {
                "node": batch["node"].filter(is_current),
                "code": batch["code"].filter(is_current),
                "links": merged.to_binary().cast(pa.binary()),
                "neighbours": Ragged(neighbours, merged.offsets).to_list_array(),
                "reach": max_distance,
                "changed": merged.sums(is_new[selected]).astype(np.int32),
            }
        )
