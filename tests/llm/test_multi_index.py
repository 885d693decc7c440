"""Test the inverted multi-index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from lintel.llm import queries
from lintel.llm.multi_index import Cells, MultiIndex, nearest_neighbours
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_same_rows, table_rows


def vectors_frame(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<float>")


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        candidates = [
            (-math.fsum(np.multiply(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def recall(actual, expected):
    true_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(true_pairs & {(row.query_id, row.vec_id) for row in actual}) / len(
        true_pairs
    )


def test_sample_search_has_high_recall_and_exact_scores(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in table_rows(sample_dir, "embeddings")
    }
    expected = list(
        brute_force_neighbours(vectors, [key for key in vectors if key % 20 == 0], 20)
    )
    actual = sorted(queries.nearest_vectors(spark, sample_dir).collect())
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert recall(actual, expected) >= 0.9
    for row in actual:
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )


def test_small_budget_gives_high_recall_on_clustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 15))[rng.integers(0, 40, 4000)] + rng.normal(
        0, 0.2, (4000, 15)
    )
    points *= rng.uniform(0.7, 1.3, (4000, 1))
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    df = vectors_frame(spark, vectors.items())
    index = MultiIndex.build(df, 1000, shard_rows=500)
    query_df = df.filter("vec_id % 40 = 0")

    budget = index.budget_for_recall(query_df, 10, sample_queries=50)
    actual = index.search(query_df, 10, budget, block_queries=30).collect()

    assert index.entries.count() == index.cells.sizes.sum() == 4000
    assert budget < 1000
    assert (
        recall(actual, brute_force_neighbours(vectors, range(0, 4000, 40), 10)) >= 0.9
    )


def test_full_budget_is_exact_with_ties_and_skewed_cell_across_shards(spark):
    points = np.random.default_rng(2).normal(size=(300, 8)).astype(np.float32)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), start=-50))
    df = vectors_frame(spark, vectors.items())
    index = MultiIndex.build(df, shard_rows=16)
    assert index.cells.shard_counts.max() > 5
    actual = index.search(df.filter("vec_id % 20 = 0"), 7, budget=300)
    assert_same_rows(actual, brute_force_neighbours(vectors, range(-40, 250, 20), 7))


def test_handles_invalid_short_and_duplicate_vectors(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [0.5, 9.0]),
        (2, [-3.0]),
        (3, [1.0, 1.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows += [(None, [1.0, 1.0]), *enumerate(invalid_vectors, start=10)]
    vectors = with_conflicting_columns(
        vectors_frame(spark, rows), "cell", "score", "rank", "shard"
    )
    expected = [(1, 1, 3, 3.0), (1, 2, 2, -3.0), (2, 1, 1, -3.0), (2, 2, 3, -3.0)]
    expected += [(3, 1, 1, 3.0), (3, 2, 2, -3.0)]
    assert_same_rows(nearest_neighbours(vectors, vectors, k=20), expected)


def test_cells_are_visited_in_order_of_summed_distance():
    rng = np.random.default_rng(3)
    cells = Cells.lay_out(tuple(rng.normal(size=(2, 9, 4))), rng.integers(0, 4, 81), 10)
    query = rng.normal(size=8)
    order = np.argsort(np.add.outer(*cells.half_distances(query)).ravel())
    order = order[cells.sizes[order] > 0]
    for n_cells, budget in enumerate(cells.budget_to_reach(query, order), start=1):
        assert cells.nearest(query, budget).tolist() == order[:n_cells].tolist()
