import math
from itertools import combinations

import numpy as np
import pytest

from litdex.llm.cells import Capacity
from litdex.llm.cover_tree import CoverTree, DualTreeSearch
from litdex.llm.exact_search import Regions, exact_top_k
from litdex.llm.integer_vectors import MIN_SCORE, quantise
from litdex.sources.scratch import materialize
from tests.llm.corpus import add_conflicting_columns
from tests.llm.vectors import (
    LABELLED_VECTOR_SCHEMA,
    make_clustered_vectors,
    make_edge_case_rows,
    rank_by_similarity,
)
from tests.support import assert_same_rows

VECTOR_DATASETS = {
    "clusters": make_clustered_vectors(3_000),
    "no structure": np.floor(100 * np.random.default_rng(1).normal(size=(1_500, 64))),
    "ties": np.random.default_rng(1).integers(-1, 2, (1_500, 3)).astype(float),
    "a star": np.vstack([np.zeros(600), 9 * np.eye(600)]),
    "beyond doubles": np.random.default_rng(1)
    .integers(2**30 - 3, 2**30, (500, 4))
    .astype(float),
}


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = VECTOR_DATASETS["clusters"]
    tree = CoverTree(points, leaf_size=8)
    for node, (centre, radius) in enumerate(zip(*tree.balls)):
        assert np.linalg.norm(
            points[tree.members([node])] - centre, axis=1
        ).max() == pytest.approx(radius)
        if len(children := tree.children([node])):
            centres, radii = tree.balls.take(children)
            assert (
                sorted(tree.members(children)) == sorted(tree.members([node]))
                and (centres[0] == centre).all()
            )
            assert (
                min(math.dist(*pair) for pair in combinations(centres, 2))
                >= radii.max() - 1e-6
            )


@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_dual_tree_search_matches_brute_force(shape):
    points = VECTOR_DATASETS[shape]
    query_indices = np.arange(0, len(points), 7)
    search = DualTreeSearch(
        points[query_indices],
        points,
        np.full(len(query_indices), MIN_SCORE),
        query_indices,
        k=5,
        leaf_size=8,
    )
    scores = points[query_indices].astype(int) @ points.astype(int).T
    scores[np.arange(len(query_indices)), query_indices] = MIN_SCORE
    queries, neighbours, neighbour_scores = search.leaders.results()
    assert (
        neighbours.tolist()
        == np.argsort(-scores, axis=1, stable=True)[:, :5].ravel().tolist()
    )
    assert (neighbour_scores == scores[queries, neighbours]).all()
    assert shape != "clusters" or search.n_scored < scores.size / 8


def test_partitioned_top_k_matches_brute_force(spark):
    rows = make_edge_case_rows(400)
    invalid_rows = [
        (None, [1], "a"),
        (900, None, "a"),
        (901, [1, None], "a"),
        (902, [2**40], "a"),
        (0, [8], "a"),
        rows[9],
    ]
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(rows + invalid_rows, LABELLED_VECTOR_SCHEMA),
        "group",
        "score",
        "rank",
        "length",
        "floor",
    )
    result_df = exact_top_k(
        vectors_df.where("vec_id % 2 = 0 OR vec_id < 3"),
        vectors_df,
        4,
        capacity=Capacity(50, 40),
    )
    expected = [
        (query_id, rank, neighbour_id, score)
        for query_id, vector, _ in rows
        if query_id % 2 == 0 or query_id < 3
        for rank, (score, neighbour_id, _) in enumerate(
            [row for row in rank_by_similarity(vector, rows) if row[1] != query_id][:4],
            1,
        )
    ]
    assert_same_rows(result_df, expected)


def test_high_score_threshold_prunes_most_regions(spark):
    matrix = make_clustered_vectors(1_000, dimensions=32).astype(int)
    score_thresholds = np.sort(matrix @ matrix.T)[:, -10]
    rows = list(zip(range(1_000), matrix.tolist(), score_thresholds.tolist()))
    vectors_df = materialize(
        spark.createDataFrame(rows, ["vec_id", "embedding", "floor"])
    )
    regions = Regions.build(vectors_df, vectors_df, Capacity(50, 50), max_sample=2_000)
    assert regions.sizes.sum() == 1_000 and len(regions.sizes) >= 20
    assert (
        regions.send_further(regions.members).count() < 1_000 * len(regions.sizes) / 10
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = spark.createDataFrame(
        [(1, [2], None), (2, [-3], None)], LABELLED_VECTOR_SCHEMA
    )
    assert_same_rows(
        exact_top_k(vectors_df.where("vec_id = 1"), vectors_df, 5, exclude_own=False),
        [(1, 1, 1, 4), (1, 2, 2, -6)],
    )
    assert exact_top_k(vectors_df, vectors_df.limit(0), 5).isEmpty()
    assert exact_top_k(vectors_df.limit(0), vectors_df.limit(0), 5).isEmpty()


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors_df = spark.createDataFrame(
        [(1, [0.26, -0.26, math.nan, -math.inf, None])],
        "vec_id int, embedding array<float>",
    )
    assert quantise(vectors_df, 4).first().embedding == [1, -2, None, None, None]
    with pytest.raises(TypeError, match="quantise"):
        exact_top_k(vectors_df, vectors_df, 1)
