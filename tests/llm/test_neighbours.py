"""Test graph-based nearest-neighbour search against brute-force search."""

import logging
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.neighbour_graph import build_graph
from ledgerlens.llm.neighbour_search import find_nearest_neighbours
from tests.llm.texts import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def table(spark, vectors: np.ndarray, first_id: int = 0):
    ids = first_id + np.arange(len(vectors))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": list(vectors)}))


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left @ right.T / np.outer(*(np.linalg.norm(x, axis=1) for x in (left, right)))
    )


def recall_at_k(results, scores: dict[int, np.ndarray], k: int = 5) -> float:
    ground_truth = {
        (query_id, int(vec_id))
        for query_id, query_scores in scores.items()
        for vec_id in np.argsort(-query_scores)[:k]
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_nn_descent_and_out_of_sample_queries_meet_recall_on_clustered_data(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 10))
    clustered_points = centres[rng.integers(6, size=1030)] + rng.normal(
        0, 0.02, (1030, 10)
    )
    points = np.vstack([centres, rng.normal(size=(1000, 10)), clustered_points[:1000]])
    graph = build_graph(table(spark, points), degree=10)

    id_by_node = dict(graph.rows.select("node", "id").collect())
    edges = {
        (id_by_node[node], id_by_node[neighbour])
        for node, neighbours in graph.edges.collect()
        for neighbour in neighbours
    }
    nearest = np.argsort(-cosine_similarities(points, points), axis=1)[:, 1]
    assert np.mean([pair in edges for pair in enumerate(nearest.tolist())]) > 0.9

    query_vectors = np.vstack([clustered_points[1000:], rng.normal(size=(30, 10))])
    results = find_nearest_neighbours(
        graph, table(spark, query_vectors, 10_000), k=5, beam_width=40
    ).collect()
    assert (
        recall_at_k(
            results, dict(enumerate(cosine_similarities(query_vectors, points), 10_000))
        )
        >= 0.9
    )


def test_search_widens_narrow_beam_and_logs_recall(spark, caplog):
    points = np.random.default_rng(2).normal(size=(1500, 32))
    graph = build_graph(table(spark, points), degree=8)
    with caplog.at_level(logging.INFO, "ledgerlens"):
        results = find_nearest_neighbours(
            graph, table(spark, points[:60]), k=5, beam_width=16
        ).collect()

    scores = cosine_similarities(points[:60], points) - 9 * np.eye(60, len(points))
    recall = recall_at_k(results, dict(enumerate(scores)))
    assert recall >= 0.95
    assert f"recall {recall:.3f} on 60 queries" in caplog.messages[-1]


def test_search_finds_neighbours_in_graph_without_edges(spark):
    points = np.random.default_rng(3).normal(size=(50, 8))
    graph = build_graph(table(spark, points[:40]))
    edgeless_graph = replace(graph, edges=graph.edges.limit(0))
    results = find_nearest_neighbours(
        edgeless_graph, table(spark, points[40:], 100), k=5
    ).collect()
    assert (
        recall_at_k(
            results, dict(enumerate(cosine_similarities(points[40:], points[:40]), 100))
        )
        == 1
    )


def test_search_handles_ties_duplicates_and_invalid_vectors(crowded_spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        (1, [0.0, 1.0]),
        (1, [0.0, 1.0]),
        (2, [4.0]),
        (3, [1.0, 1.0]),
        (None, [0.0, 1.0]),
    ]
    rows += [(i, [1.0, 0.0]) for i in range(10, 30)] + list(
        enumerate(invalid_vectors, 50)
    )
    vectors_df = with_conflicting_columns(
        crowded_spark.createDataFrame(rows, VECTORS_SCHEMA).coalesce(2)
    )
    results = sorted(
        find_nearest_neighbours(build_graph(vectors_df), vectors_df, k=3).collect()
    )

    neighbours_by_query = {
        i: [row.vec_id for row in results if row.query_id == i] for i, *_ in results
    }
    assert neighbours_by_query == {
        1: [3, 2, 10],
        2: [10, 11, 12],
        3: [1, 2, 10],
        10: [2, 11, 12],
        11: [2, 10, 12],
        **{i: [2, 10, 11] for i in range(12, 30)},
    }
    assert [row[1::2] for row in results[:3]] == [
        (1, pytest.approx(0.5**0.5)),
        (2, 0),
        (3, 0),
    ]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_handles_fewer_than_k_candidates(spark, count):
    rows = [(i, [1.0, float(i)]) for i in range(count)]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).coalesce(1)
    assert find_nearest_neighbours(
        build_graph(vectors_df), vectors_df, k=5
    ).count() == count * (count - 1)


def test_search_job_meets_recall_target_with_exact_scores(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet").orderBy("vec_id").collect()
    )
    points = np.array([row.embedding for row in rows])
    scores = cosine_similarities(points, points) - 9 * np.eye(len(points))
    results = queries.embedding_neighbours(spark, data_dir).collect()
    assert (
        recall_at_k(
            results,
            {query_id: scores[query_id] for query_id in range(0, len(points), 50)},
        )
        >= 0.9
    )
    expected_scores = [scores[row.query_id, row.vec_id] for row in results]
    assert [row.score for row in results] == pytest.approx(expected_scores, abs=1e-14)
