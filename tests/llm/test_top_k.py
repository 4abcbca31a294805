"""Compare sharded ball-tree search with brute-force scoring of all pairs."""

import numpy as np

from reviewtone.llm.ball_tree import INT64_MAX, BallTree, TopKBuffer
from reviewtone.llm.top_k import quantize, top_k_inner_products
from tests.llm.corpora import table

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    def score(query_id: int, vec_id: int) -> int:
        return max(
            min(
                sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])),
                INT64_MAX,
            ),
            -INT64_MAX,
        )

    def get_top_k(query_id: int) -> list[int]:
        return sorted(
            vectors.keys() - {query_id},
            key=lambda vec_id: (-score(query_id, vec_id), vec_id),
        )[:k]

    return [
        (query_id, rank, vec_id, score(query_id, vec_id))
        for query_id in query_ids
        for rank, vec_id in enumerate(get_top_k(query_id), 1)
    ]


def test_top_k_is_exact_across_shards_and_blocks_despite_ties(spark):
    points = np.random.default_rng(1).integers(-3, 4, (400, 5))
    points[::3] = 3
    vectors = dict(enumerate(points.tolist()))
    query_ids = list(range(0, 400, 20))
    df = table(spark, vectors.items(), VECTORS_SCHEMA)
    actual = top_k_inner_products(
        df, df.filter("vec_id % 20 = 0"), k=7, shard_rows=20, block_rows=8
    )
    assert sorted(actual.collect()) == brute_force(vectors, query_ids, 7)


def test_bounds_prune_clustered_points_and_score_threshold_prunes_more():
    rng = np.random.default_rng(2)
    points = rng.integers(-500, 500, (30, 8))[
        rng.integers(30, size=4000)
    ] + rng.integers(-5, 6, (4000, 8))
    tree = BallTree.from_bytes(
        BallTree.build(np.arange(4000), points, leaf_rows=32).to_bytes()
    )
    queries = points[:50]
    buffer = TopKBuffer(np.full(50, -INT64_MAX), np.full(50, INT64_MAX), k=5)
    n_scored = tree.search(queries, buffer)
    assert (
        buffer.ids == np.argsort(-queries @ points.T, axis=1, kind="stable")[:, :5]
    ).all()
    assert n_scored < 50 * 4000 / 3
    high_threshold_buffer = TopKBuffer(
        2 * buffer.scores[:, 0], np.zeros(50, np.int64), k=5
    )
    assert tree.search(queries, high_threshold_buffer) < n_scored / 3
    assert not len(high_threshold_buffer.found()[0])


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [2**62, 2**62],
        2: [-(2**63), 5],
        3: [2**40 + 1],
        4: [],
        5: [1, 2, 3],
        6: [2**20 + 1, 0],
    }
    rows = [
        *valid_vectors.items(),
        (5, [1, 2, 3]),
        (5, [9]),
        (None, [1]),
        (7, None),
        (8, [1, None]),
    ]
    df = table(spark, rows, VECTORS_SCHEMA)
    assert sorted(top_k_inner_products(df, df, k=20).collect()) == brute_force(
        valid_vectors, list(valid_vectors), 20
    )
    assert top_k_inner_products(df.limit(0), df, k=2).isEmpty()
    assert top_k_inner_products(df, df.limit(0), k=2).isEmpty()


def test_quantize_floors_values_and_returns_null_for_non_finite_input(spark):
    rows = [
        ([0.5, -0.001, 0.0],),
        ([float("nan")],),
        ([1.0, float("-inf")],),
        ([None, 1.0],),
        (None,),
    ]
    df = table(spark, rows, "embedding array<float>")
    assert df.select(quantize(df.embedding, 64)).collect() == [
        ([32, -1, 0],),
        *[(None,)] * 4,
    ]
