"""Test collision-counting LSH nearest-neighbour search against brute force."""

import math

import numpy as np
from pyspark.sql.functions import lit

from deedmart.llm import neighbours
from deedmart.llm.neighbours import LshConfig, LshIndex, nearest_neighbours
from deedmart.session import create_local_dataframe


def embeddings(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id bigint, embedding array<double>")


def test_recall_across_segments_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 32)) * rng.lognormal(0, 0.4, size=(3000, 1))
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    config = LshConfig(segment_rows=1000, block_queries=20)
    results = (
        nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors, 10, config)
        .orderBy("rank")
        .collect()
    )

    products = matrix @ matrix.T
    np.fill_diagonal(products, -np.inf)
    hits = 0
    for query_id in range(0, 3000, 100):
        top_k = [row for row in results if row.query_id == query_id]
        assert [row.rank for row in top_k] == list(range(1, 11))
        assert np.allclose(
            [row.score for row in top_k],
            np.sort(products[query_id, [row.vec_id for row in top_k]])[::-1],
        )
        hits += len(
            {row.vec_id for row in top_k} & set(np.argsort(-products[query_id])[:10])
        )
    assert hits / 300 >= 0.95


def test_search_verifies_few_candidates_on_clustered_data():
    rng = np.random.default_rng(2)
    matrix = (
        rng.normal(size=(100, 32)).repeat(50, axis=0)
        + rng.normal(size=(5000, 32)) * 0.3
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    ids, _, num_verified = LshIndex(np.arange(5000), matrix, LshConfig()).search(
        0, matrix[0], 10
    )
    assert len(set(ids) & set(np.argsort(-matrix @ matrix[0])[1:11])) >= 9
    assert num_verified < 100


def test_collision_counting_strategies_agree(monkeypatch):
    matrix = np.random.default_rng(4).normal(size=(2000, 16))
    index = LshIndex(np.arange(2000), matrix, LshConfig())
    results = set()
    for cost in (0, 8, 10**6):
        monkeypatch.setattr(neighbours, "ENTRY_COST", cost)
        ids, _, num_verified = index.search(0, matrix[0], 10)
        results.add((*ids, num_verified))
    assert len(results) == 1


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0]),
        (5, [2.0, 1]),
        (5, [2.0, 1]),
        (3, [2.0, -1]),
        (4, [-1e30, 0]),
        (6, [1e-30, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0],
        [1.0, None],
        [math.nan, 1],
        [math.inf, 1],
        [-math.inf, 1],
        [1.0, 1, 1],
    ]
    vectors = embeddings(
        spark, [*valid_rows, (None, [9.0, 9]), *enumerate(invalid_vectors, 10)]
    )
    vectors = vectors.withColumns({"score": lit("x"), "segment": lit(7)})
    result_df = nearest_neighbours(
        vectors.filter("vec_id = 0 OR vec_id >= 10"), vectors, 20
    ).orderBy("rank")
    assert result_df.collect() == [
        (0, 1, 3, 2),
        (0, 2, 5, 2),
        (0, 3, 6, 1e-30),
        (0, 4, 4, -1e30),
    ]


def test_handles_vector_duplicated_in_a_third_of_rows(spark):
    matrix = np.random.default_rng(3).normal(size=(900, 8))
    matrix[::3] = 5.0
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    result_df = nearest_neighbours(
        vectors.filter("vec_id = 6"), vectors, 4, LshConfig(segment_rows=200)
    )
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [0, 3, 9, 12]


def test_empty_input_returns_no_neighbours(spark):
    assert nearest_neighbours(
        embeddings(spark, [(1, [1.0])]), embeddings(spark, []), 3
    ).isEmpty()
    assert nearest_neighbours(
        embeddings(spark, []), embeddings(spark, [(1, [1.0])]), 3
    ).isEmpty()
