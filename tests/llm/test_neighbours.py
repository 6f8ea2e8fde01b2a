"""Tests for the sharded HNSW index against brute-force nearest neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from opsmetrics.llm import neighbours, queries
from opsmetrics.llm.hnsw import HnswGraph
from tests.llm.support import read_sample_rows, with_clashing_columns
from tests.support import make_df, collect_sorted_rows, sample_folder


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<float>", *rows)
    )


def recall(results, vectors: np.ndarray, k: int) -> float:
    """Check the result scores and return recall@k, using every 20th vector as a query."""
    dot_products = vectors.astype(float) @ vectors.astype(float).T
    assert all(
        row.score == pytest.approx(dot_products[row.query_id, row.vec_id], abs=1e-12)
        for row in results
    )
    np.fill_diagonal(dot_products, -np.inf)
    top_k = np.argsort(-dot_products[::20].round(10), kind="stable")[:, :k]
    expected_pairs = {
        (20 * query_index, vec_id)
        for query_index, vec_ids in enumerate(top_k)
        for vec_id in vec_ids
    }
    assert len(results) == len(expected_pairs)
    return len(expected_pairs & {(row.query_id, row.vec_id) for row in results}) / len(
        expected_pairs
    )


def test_graph_is_layered_and_links_stay_within_their_layer():
    graph = HnswGraph.build(
        np.random.default_rng(0).normal(size=(600, 8)), degree=4, width=16
    )
    levels = np.diff(graph.offsets) // 4 - 2
    assert levels[0] == levels.max() >= 2
    for node, slots in enumerate(np.split(graph.links, graph.offsets[1:-1])):
        for layer, links in enumerate(np.split(slots, range(8, len(slots), 4))):
            neighbour_ids = links[links >= 0].tolist()
            assert len({*neighbour_ids, node}) == len(neighbour_ids) + 1 and all(
                levels[neighbour_ids] >= layer
            )


def test_recall_with_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(4500, 32)) * rng.lognormal(0, 0.4, (4500, 1))).astype(
        np.float32
    )
    vectors[::3] = 2 * vectors[1]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = neighbours.build_index(embeddings_df, shard_vectors=900)
    assert index.nodes.selectExpr("sum(size(vec_ids))").first()[0] == len(vectors)
    results = neighbours.search(
        index, embeddings_df.filter("vec_id % 20 = 0"), 20, block_queries=100
    ).collect()
    assert recall(results, vectors, 20) > 0.97


def test_graph_search_recall_with_many_near_duplicates():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4500, 32))
    vectors[::3] = vectors[1] + rng.normal(0, 0.001, (1500, 32))
    query_vectors = vectors[::60]
    results = HnswGraph.build(vectors, degree=32, width=64).search(query_vectors, 160)
    top_k = np.argsort(-query_vectors @ vectors.T)[:, :20]
    assert (
        np.mean(
            [np.isin(expected_ids, beam) for expected_ids, beam in zip(top_k, results)]
        )
        > 0.97
    )


def test_invalid_vectors_are_ignored_and_ties_break_by_smallest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (9, [2, 1]),
        (4, [2, 1]),
        (4, [2, 1]),
        (5, [-3e38, 3e38]),
        (6, [1, 0, 0]),
        (7, [1, 1, 1]),
    ]
    invalid_rows = enumerate(
        [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]], 20
    )
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, *invalid_rows, (None, [1, 0]), (8, [1])]
    )
    result_df = neighbours.search(
        neighbours.build_index(embeddings_df),
        embeddings_df.filter("vec_id NOT IN (5, 7, 9)"),
        20,
    )
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id") == [
        (1, 1, 4),
        (1, 2, 9),
        (1, 3, 5),
        (4, 1, 9),
        (4, 2, 1),
        (4, 3, 5),
        (6, 1, 7),
    ]


def test_empty_input_returns_no_neighbours(spark):
    embeddings_df = make_embeddings_df(spark, [])
    assert neighbours.search(
        neighbours.build_index(embeddings_df), embeddings_df, 20
    ).isEmpty()


def test_query_has_high_recall(spark):
    rows = sorted(
        read_sample_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        recall(
            queries.nearest_vectors(spark, sample_folder("sf0.1")).collect(),
            vectors,
            20,
        )
        > 0.97
    )
