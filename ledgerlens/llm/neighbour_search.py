"""Batch approximate nearest neighbour (ANN) search using greedy beam search on a neighbour graph.

Recall at a fixed beam width drops as the graph grows. Each search therefore checks a sample of its
results against brute force and widens the beam for all queries until it reaches the target recall.
"""

import logging
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zip_with,
)

from ledgerlens.llm.neighbour_graph import (
    NeighbourGraph,
    top_n_per_group,
    to_matrix,
    prepare_vectors,
)
from ledgerlens.operators.skew import skew_lookup_join
from ledgerlens.sources.scratch import drop_materialized, stash, materialize_with_counts

BEAM_WIDTH = 128
# At this sample size, the target recall is at least five standard errors above 0.9.
NUM_RECALL_PROBES = 512
TARGET_RECALL = 0.95

_log = logging.getLogger(__name__)

_BLOCK_ROWS = 1024
# Similarities within this tolerance differ only by rounding, so either row counts as correct.
_TIE_TOLERANCE = 1e-14
_ENTRY_POINTS_PER_QUERY = 4
_SEARCH_STATE_SCHEMA = "query long, code binary, beam array<long>, distances array<float>, frontier array<long>"


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam_width: int = BEAM_WIDTH,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the
    double-precision cosine similarity of the original vectors, with ties broken by the smaller id.
    The row with the query's own id and vector is excluded. Rows are deduplicated on id and vector,
    and invalid rows are dropped. A query with fewer than ``k`` candidates returns all of them, and
    one with no candidates returns no rows. Other input columns are ignored.

    The beam width starts at ``beam_width`` and doubles until recall reaches ``TARGET_RECALL`` on
    ``NUM_RECALL_PROBES`` distinct queries sampled by hash, or on all queries if there are fewer.
    Recall is logged for each beam width.
    """
    query_df = stash(
        prepare_vectors(queries, vec_id, embedding).dropDuplicates(["id", "node"])
    )
    query_df = query_df.withColumnsRenamed(
        {"id": "query_id", "node": "query", "vector": "wanted"}
    )
    top_matches = _search_to_target_recall(
        graph, query_df.dropDuplicates(["query"]), k, max(beam_width, k + 1)
    )

    def is_not_self_match(match: Column) -> Column:
        return (match["id"] != col("query_id")) | (match["node"] != col("query"))

    query_matches = skew_lookup_join(
        query_df.select("query_id", "query"), top_matches, ["query"], "inner"
    )
    neighbours = F.slice(F.filter("matches", is_not_self_match), 1, k)
    return query_matches.select("query_id", posexplode(neighbours)).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        col("col.id").alias("vec_id"),
        (-col("col.loss")).alias("score"),
    )


def _search_to_target_recall(
    graph: NeighbourGraph, queries: DataFrame, k: int, beam_width: int
) -> DataFrame:
    """Return each query's top ``matches`` at the first beam width that meets the target recall."""
    # Keep k + 1 candidates throughout, because one of them may be the query itself.
    vectors = graph.rows.select("node", "id", "vector").dropDuplicates(["node", "id"])
    vectors = stash(top_n_per_group(vectors, "node", "id", k + 1))
    query_vectors = queries.select("query", "wanted")
    exact_scores = _exact_top_scores(
        vectors,
        dict(query_vectors.orderBy(xxhash64("query")).take(NUM_RECALL_PROBES)),
        k + 1,
    )

    states = _init_search_states(graph, queries.select("query", "code"))
    num_seeds = 0
    while True:
        states = _beam_search(graph, states, beam_width, num_seeds)
        top_matches = stash(
            _rerank_candidates(states.join(query_vectors, "query"), vectors, k + 1)
        )
        recall = _compute_recall(top_matches, exact_scores, k)
        _log.info(
            "recall %.3f on %d queries with a beam of %d",
            recall,
            len(exact_scores),
            beam_width,
        )
        # A beam seeded with every node covers the whole graph, so its results are exact.
        if recall >= TARGET_RECALL or num_seeds >= graph.nodes.count():
            drop_materialized(vectors)
            return top_matches
        drop_materialized(top_matches)
        num_seeds = beam_width = 2 * beam_width
        states = states.withColumn("frontier", col("beam"))


def _rerank_candidates(beams: DataFrame, vectors: DataFrame, count: int) -> DataFrame:
    scored = (
        beams.select("query", "wanted", explode("beam").alias("node"))
        .join(vectors, "node")
        .select(
            "query",
            struct(
                (-_cosine_similarity("wanted", "vector")).alias("loss"), "id", "node"
            ),
        )
        .toDF("query", "match")
    )
    matches = array_sort(collect_list("match")).alias("matches")
    return (
        top_n_per_group(scored, "query", "match", count).groupBy("query").agg(matches)
    )


def _exact_top_scores(
    vectors: DataFrame, probes: dict[int, list], count: int
) -> dict[int, list]:
    """Compute each probe's top ``count`` cosine similarities by brute force, highest first."""
    if not probes:
        return {}
    scan_fn = partial(
        _scan, list(probes), _to_normalized_matrix(pa.array(probes.values())), count
    )
    scores = vectors.select("vector").mapInArrow(scan_fn, "query long, score double")
    top_by_query = top_n_per_group(scores, "query", desc("score"), count).groupBy(
        "query"
    )
    return dict(
        top_by_query.agg(sort_array(collect_list("score"), asc=False)).collect()
    )


def _scan(
    queries: list[int],
    probes: np.ndarray,
    count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score all probes against one block of rows at a time, keeping only the top similarities."""
    top_scores = np.empty((len(probes), 0))
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            block = _to_normalized_matrix(batch["vector"].slice(start, _BLOCK_ROWS))
            shared_dims = min(probes.shape[1], block.shape[1])
            scores = probes[:, :shared_dims] @ block[:, :shared_dims].T
            top_scores = np.sort(np.hstack([top_scores, scores]), axis=1)[:, -count:]
    yield pa.record_batch(
        {"query": np.repeat(queries, top_scores.shape[1]), "score": top_scores.ravel()}
    )


def _to_normalized_matrix(vectors: pa.Array) -> np.ndarray:
    """Return one L2-normalized float64 row per vector, zero-padded to the longest vector."""
    lengths = vectors.value_lengths().to_numpy()
    value_mask = np.arange(lengths.max()) < lengths[:, None]
    matrix = np.zeros(value_mask.shape)
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix / np.hypot.reduce(abs(matrix), axis=1, keepdims=True)


def _compute_recall(
    top_matches: DataFrame, exact_scores: dict[int, list], k: int
) -> float:
    """Compute recall@k over the probe queries, excluding self-matches."""
    matches_by_query = dict(
        top_matches.filter(col("query").isin(list(exact_scores))).collect()
    )
    hits = total = 0
    for query, scores in exact_scores.items():
        matches = matches_by_query.get(query, [])
        self_offset = int(any(match.node == query for match in matches))
        if true_scores := scores[self_offset : self_offset + k]:
            losses = np.array(
                [match.loss for match in matches[self_offset : self_offset + k]], float
            )
            hits += np.count_nonzero(-losses >= true_scores[-1] - _TIE_TOLERANCE)
            total += len(true_scores)
    return hits / total if total else 1.0


def _init_search_states(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Build the initial search states. A query that is a graph node also starts from that node."""
    entry_points = expr(f"array({', '.join(map(str, graph.entries))})").cast(
        "array<long>"
    )
    slice_start = (
        pmod("query", lit(max(len(graph.entries) - _ENTRY_POINTS_PER_QUERY, 1))).cast(
            "int"
        )
        + 1
    )
    start_nodes = array_append(
        F.slice(entry_points, slice_start, _ENTRY_POINTS_PER_QUERY), col("query")
    )
    return queries.withColumns(
        {
            "beam": array().cast("array<long>"),
            "distances": array().cast("array<float>"),
            "frontier": start_nodes,
        }
    )


def _beam_search(
    graph: NeighbourGraph, states: DataFrame, beam_width: int, num_seeds: int
) -> DataFrame:
    """Run beam search until no neighbouring node improves any ``beam``, and return the states.

    All queries advance in lockstep. Each hop joins the frontier (nodes just added to a beam) to its
    neighbours and keeps the nearest candidates. The first hop also adds ``num_seeds`` candidates
    sampled by hash, so the search can enter otherwise unreachable parts of the graph.
    """
    converged_dfs = []
    while True:
        frontier = states.select("query", explode("frontier").alias("node"))
        neighbours_and_self = array_append(coalesce("neighbours", array()), col("node"))
        expanded = frontier.join(graph.edges, "node", "left").select(
            "query", explode(neighbours_and_self)
        )
        candidates = expanded.toDF("seen_by", "node").join(graph.nodes, "node")
        if num_seeds and not converged_dfs:
            seed_nodes = broadcast(graph.nodes.orderBy("node").limit(num_seeds))
            candidates = candidates.unionByName(
                states.select(col("query").alias("seen_by")).crossJoin(seed_nodes)
            )
        cogrouped = states.groupBy("query").cogroup(candidates.groupBy("seen_by"))
        next_states = cogrouped.applyInArrow(
            _make_hop_fn(beam_width), _SEARCH_STATE_SCHEMA
        )
        is_active = size("frontier") > 0
        next_states, counts = materialize_with_counts(next_states, going_on=is_active)
        converged_dfs.append(next_states.filter(~is_active))
        if not counts["going_on"]:
            return reduce(DataFrame.union, converged_dfs)
        states = next_states.filter(is_active)


def _make_hop_fn(beam_width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def update_beam(state: pa.Table, candidates: pa.Table) -> pa.Table:
        beam, distances = (
            state[name][0].values.to_numpy() for name in ("beam", "distances")
        )
        nodes, row_indices = np.unique(candidates["node"].to_numpy(), return_index=True)
        is_new = ~np.isin(nodes, beam, assume_unique=True)
        codes = [
            state["code"].combine_chunks(),
            candidates["code"].take(row_indices[is_new]).combine_chunks(),
        ]
        points = to_matrix(pa.concat_arrays(codes))
        deltas = points[1:] - points[0]

        nodes = np.concatenate([beam, nodes[is_new]])
        distances = np.concatenate([distances, np.einsum("ij,ij->i", deltas, deltas)])
        # Only a strictly closer node can evict another, which guarantees termination.
        top_indices = distances.argsort(kind="stable")[:beam_width]
        return pa.table(
            {
                "query": state["query"],
                "code": state["code"],
                "beam": [nodes[top_indices]],
                "distances": [distances[top_indices]],
                "frontier": [nodes[top_indices[top_indices >= len(beam)]]],
            }
        )

    return update_beam


def _cosine_similarity(col_a: str, col_b: str) -> Column:
    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda x, y: coalesce(x * y, lit(0.0)))
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    return try_divide(
        dot(col_a, col_b), sqrt(dot(col_a, col_a)) * sqrt(dot(col_b, col_b))
    )
