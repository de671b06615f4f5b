"""Test nearest neighbour graph construction and search against a brute-force reference."""

import numpy as np
import pytest

from martloom.llm import neighbour_search
from martloom.llm.jobs import nearest_neighbours, read_corpus_table
from martloom.llm.neighbour_graph import build_graph
from martloom.llm.neighbour_search import measure_recall, search_graph, search_to_recall
from tests.llm.support import read_sample_rows, table, with_clashing_columns
from tests.support import records, rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list], queries: dict[int, list], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours = []
    for query_id, query in sorted(queries.items()):
        scores = matrix @ query
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    vectors = {vec_id: [1.0, 0.0] for vec_id in range(100, 400)} | {
        1: [1.0, -0.0],
        2: [1.0, 5.0],
        3: [-4e100, 1.0],
    }
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    values = [
        *vectors.items(),
        (2, vectors[2]),
        (None, [9.0, 9.0]),
        *enumerate(invalid, 10),
    ]
    embeddings = with_clashing_columns(table(spark, VECTORS_SCHEMA, values))
    graph = build_graph(embeddings)
    assert graph.nodes.count() == 3
    assert rows(search_graph(graph, embeddings, 3)) == brute_force_neighbours(
        vectors, vectors, 3
    )
    all_neighbours = search_graph(graph, embeddings.filter("vec_id = 3"), 400, beam=401)
    assert rows(all_neighbours) == brute_force_neighbours(vectors, {3: vectors[3]}, 400)


def test_nn_descent_finds_neighbours_and_unseen_queries_reach_their_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbour_search, "_LANE_VISITS", 16)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(8, 8))
    points = (
        5
        * (centres / np.linalg.norm(centres, axis=1, keepdims=True))[
            rng.integers(8, size=2040)
        ]
    )
    points += 0.3 * rng.normal(size=points.shape)
    vectors = dict(enumerate(points[:2000].tolist()))
    queries = dict(enumerate(points[2000:].tolist(), 2000))
    graph = build_graph(table(spark, VECTORS_SCHEMA, vectors.items()), degree=12)

    node_by_id = dict(rows(graph.members, "vec_id", "node"))
    adjacency = {row["node"]: row["links"] for row in records(graph.nodes)}
    nearest = brute_force_neighbours(vectors, dict(list(vectors.items())[:200]), 5)
    assert (
        np.mean(
            [
                node_by_id[vec_id] in adjacency[node_by_id[query_id]]
                for query_id, _, vec_id, _ in nearest
            ]
        )
        >= 0.9
    )
    actual = rows(
        search_graph(graph, table(spark, VECTORS_SCHEMA, queries.items()), 10, beam=40)
    )
    assert recall(actual, brute_force_neighbours(vectors, queries, 10)) >= 0.9


def test_widens_beam_when_recall_is_too_low(spark):
    # These scores are so small that an absolute tolerance would treat them all as equal.
    vectors = dict(
        enumerate((1e-9 * np.random.default_rng(1).normal(size=(600, 32))).tolist())
    )
    embeddings = table(spark, VECTORS_SCHEMA, [*vectors.items(), (-20, [1.0])])
    graph = build_graph(embeddings, degree=6, max_passes=0)
    result = search_to_recall(
        graph,
        embeddings,
        embeddings.filter("vec_id % 20 = 0"),
        10,
        min_recall=0.99,
        beam=16,
    )
    expected = brute_force_neighbours(
        vectors, {vec_id: vectors[vec_id] for vec_id in range(0, 600, 20)}, 10
    )
    assert result.beam > 16
    assert result.recall == recall(rows(result.found), expected) >= 0.99


@pytest.mark.parametrize("values", [[], [(0, [1.0, 2.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, values):
    embeddings = table(spark, VECTORS_SCHEMA, values)
    neighbours = search_graph(build_graph(embeddings), embeddings, 5)
    assert (
        neighbours.isEmpty()
        and measure_recall(embeddings, embeddings, neighbours, 5) == 1.0
    )


def test_recall_and_scores_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(data_dir, "embeddings")
    }
    expected = brute_force_neighbours(
        vectors, {vec_id: vectors[vec_id] for vec_id in vectors if vec_id % 20 == 0}, 20
    )
    result = nearest_neighbours(spark, data_dir)
    actual = rows(result)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    dot_products = [
        np.dot(vectors[query_id], vectors[vec_id]) for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(dot_products, 1e-12)
    assert recall(actual, expected) >= 0.95

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    top_10 = result.filter("rank <= 10")
    assert measure_recall(
        embeddings, embeddings.filter("vec_id % 20 = 0"), top_10, 20
    ) == recall(rows(top_10), expected)
