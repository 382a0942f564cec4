import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from dealflow.llm import neighbours
from dealflow.llm.neighbours import (
    build_index,
    find_nearest_neighbours,
    query_nearest_neighbours,
)
from dealflow.llm.proximity_graph import Graph, build_edges, robust_prune
from tests.llm.support import create_dataframe, add_conflicting_columns
from tests.support import rows_of, sample_folder

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def assert_ranked_with_recall(result, vectors, min_recall):
    """Check ranking and mean recall@20. ``vectors`` is indexed by ID, and every 20th vector is a query."""
    matches_by_query, recalls = defaultdict(list), []
    for query_id, *match in rows_of(result):
        matches_by_query[query_id].append(match)
    assert list(matches_by_query) == list(range(0, len(vectors), 20))
    for query_id, matches in matches_by_query.items():
        scores = np.cumsum(
            vectors.astype(float) * vectors[query_id].astype(float), axis=1
        )[:, -1]
        ids = sorted(
            (vec_id for _, vec_id, _ in matches),
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        assert matches == [
            [rank, vec_id, scores[vec_id]] for rank, vec_id in enumerate(ids, 1)
        ]
        assert len(set(ids) - {query_id}) == 20
        ground_truth_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:21]
            if vec_id != query_id
        ][:20]
        recalls.append(len(set(ground_truth_ids) & set(ids)) / 20)
    assert np.mean(recalls) >= min_recall


def test_recall_on_sample_data(spark):
    folder = sample_folder("sf0.1")
    vectors = np.array(
        pq.read_table(f"{folder}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert_ranked_with_recall(query_nearest_neighbours(spark, folder), vectors, 0.97)


def test_recall_across_shards_with_clusters_varying_norms_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 60)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(12, 24))[rng.integers(12, size=3000)] + 0.4 * rng.normal(
        size=(3000, 24)
    )
    vectors = (vectors * rng.lognormal(0, 0.5, (3000, 1))).astype(np.float32)
    vectors[::3] = 4 * vectors[0]
    embeddings = create_dataframe(spark, enumerate(vectors), VECTORS_SCHEMA)
    index = build_index(embeddings, shard_vectors=1000)
    assert index.shards == 3
    assert_ranked_with_recall(
        find_nearest_neighbours(index, embeddings.where("vec_id % 20 = 0")),
        vectors,
        0.95,
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [2, 5]),
        (2, [2, -5]),
        (2, [-9, 0]),
        (3, [-3e38, 1e-40]),
        (4, [1, 1, 1]),
    ]
    invalid_rows = [
        (None, [9, 9]),
        *enumerate([None, [], [0, -0.0], [None, 9], [math.nan, 9], [math.inf, 9]], 5),
    ]
    embeddings = add_conflicting_columns(
        create_dataframe(spark, valid_rows + invalid_rows, VECTORS_SCHEMA),
        "vector shard score rank",
    )
    result = find_nearest_neighbours(
        build_index(embeddings, shard_vectors=4),
        embeddings.where("vec_id NOT IN (1, 2, 3)"),
    )
    assert rows_of(result) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, pytest.approx(-3e38)),
    ]


def test_empty_index_returns_no_neighbours(spark):
    empty_df = create_dataframe(spark, [], VECTORS_SCHEMA)
    assert find_nearest_neighbours(
        build_index(empty_df), create_dataframe(spark, [(0, [1])], VECTORS_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize(
    ("relaxation", "chosen"), [(1.0, [1, 3, -1]), (1.2, [1, 3, 4])]
)
def test_pruning_keeps_one_neighbour_per_direction_and_relaxation_adds_long_range_edge(
    relaxation, chosen
):
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [10, 0]], np.float32)
    assert robust_prune(
        points, np.array([0]), np.array([[4, 3, -1, 2, 1]]), 3, relaxation
    ).tolist() == [chosen]


def test_all_nodes_are_reachable_with_degree_one():
    points = np.random.default_rng(6).normal(size=(200, 3)).astype(np.float32)
    graph = Graph(points, build_edges(points, 7, degree=1, width=4, relaxation=1.2), 7)
    assert sorted(graph.search(points[:1], 200)[0]) == list(range(200))
