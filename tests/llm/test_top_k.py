"""Test that pivot-based top-k search matches brute force and prunes clustered vectors."""

import math

import numpy as np
import pytest

from reelwise.llm.kernels.pivots import PivotTable
from reelwise.llm.top_k import quantize, top_inner_products
from reelwise.sources.literals import literal_table

INVALID_VECTOR_ROWS = [
    (900, None),
    (905, [None]),
    (910, [math.nan]),
    (915, [-math.inf]),
    (920, [1e30]),
    (None, [9]),
]


def embeddings(spark, rows):
    df = literal_table(spark, rows, "vec_id long, embedding array<float>")
    return df.selectExpr(
        "*", "int(NULL) AS label", "'x' AS vector", "'x' AS tile", "'x' AS score"
    )


@pytest.mark.parametrize(("tile_rows", "block_queries"), [(8192, 8192), (70, 16)])
def test_top_k_matches_brute_force(spark, tile_rows, block_queries):
    matrix = np.random.default_rng(1).normal(size=(300, 3)).astype(np.float32)
    matrix[100:200], matrix[250] = matrix[0], 0
    rows = [
        *enumerate(matrix.tolist(), start=-20),
        (500, []),
        (505, [-0.001]),
        (510, [1.0] * 2000),
    ]
    vectors = quantize(embeddings(spark, rows + rows[:9] + INVALID_VECTOR_ROWS))
    queries = vectors.where("vec_id % 5 = 0")
    actual = top_inner_products(
        queries, vectors, 5, 8, tile_rows, block_queries
    ).collect()

    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    expected = []
    for query_id in (vec_id for vec_id in quantized if vec_id % 5 == 0):
        scores = {
            v: sum(a * b for a, b in zip(quantized[query_id], quantized[v]))
            for v in quantized
            if v != query_id
        }
        top_k = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:5]
        expected += [
            (query_id, rank, *item) for rank, item in enumerate(top_k, start=1)
        ]
    assert sorted(map(tuple, actual)) == expected


def test_pivot_search_prunes_other_clusters():
    rng = np.random.default_rng(2)
    centroids = rng.choice([-100, 100], (20, 64))
    vectors = np.repeat(centroids, 200, axis=0) + rng.integers(-5, 6, (4000, 64))
    ids, _, num_scored = PivotTable(np.arange(4000), vectors, 32).search(
        0, vectors[0], 5
    )
    assert (
        ids.tolist()
        == (1 + np.argsort(-(vectors[1:] @ vectors[0]), kind="stable")[:5]).tolist()
    )
    assert num_scored < 500


@pytest.mark.parametrize(
    ("rows", "expected"), [([], 0), ([(0, [1.0])], 0), ([(0, [1.0]), (1, [2.0])], 2)]
)
def test_result_count_is_limited_by_available_vectors(spark, rows, expected):
    vectors = quantize(embeddings(spark, rows))
    assert top_inner_products(vectors, vectors).count() == expected
