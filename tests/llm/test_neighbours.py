import math

import numpy as np
import pytest

from litdex.llm import inputs
from litdex.llm.dimension_scan import prune_pairs
from litdex.llm.neighbours import SearchMetrics, VectorIndex
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def make_vectors_df(spark, matrix):
    return spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)


def spread_out(rng):
    return rng.normal(size=(3_000, 64))


def clustered_with_unequal_lengths(rng):
    centres = rng.normal(size=(30, 48))[rng.integers(30, size=3_000)]
    return (centres + 0.3 * rng.normal(size=(3_000, 48))) * rng.uniform(
        0.5, 2, (3_000, 1)
    )


@pytest.mark.parametrize("draw", [spread_out, clustered_with_unequal_lengths])
def test_search_has_high_recall_and_exact_scores(spark, draw):
    matrix = draw(np.random.default_rng(1)).astype(np.float32).astype(float)
    vectors_df = make_vectors_df(spark, matrix)
    index = VectorIndex.build(vectors_df)
    queries_df = vectors_df.where("vec_id % 5 = 0")
    n_probes = index.choose_probes(queries_df, 10)
    result_df = index.search(
        queries_df, 10, n_probes, vectors_per_task=500, queries_per_task=200
    )
    rows = result_df.collect()

    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 3_000, 5)
        for vec_id in np.argsort(-scores[query_id])[:10]
    }
    recall = len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / len(
        ground_truth
    )
    assert (
        len(rows) == len(ground_truth)
        and recall >= 0.94
        and n_probes < len(index.list_sizes)
    )
    assert all(
        math.isclose(row.score, scores[row.query_id, row.vec_id], rel_tol=1e-12)
        for row in rows
    )
    assert index.measure_recall(queries_df, result_df, 10) == pytest.approx(
        recall, abs=0.03
    )


def test_search_prunes_dimensions_on_sample_vectors(spark, sample):
    vectors_df = inputs.read(
        spark, sample.folder.replace("sf0.01", "sf0.1"), "embeddings"
    )
    index = VectorIndex.build(vectors_df)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    metrics = SearchMetrics(
        spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)
    )
    result_df = index.search(
        queries_df, 20, index.choose_probes(queries_df, 20), effort=metrics
    )
    assert index.measure_recall(queries_df, result_df, 20) >= 0.94
    assert 0 < metrics.read.value < 0.8 * metrics.offered.value


def test_search_splits_skewed_list_and_breaks_ties_by_smallest_id(spark):
    matrix = np.random.default_rng(2).normal(size=(600, 20))
    matrix[::3] = 3 * matrix[0]
    vectors_df = make_vectors_df(spark, matrix)
    queries_df = vectors_df.where("vec_id % 3 = 0")
    result_df = VectorIndex.build(vectors_df).search(
        queries_df, 4, 1, vectors_per_task=50, queries_per_task=70
    )
    expected = [
        (query_id, rank, vec_id)
        for query_id in range(0, 600, 3)
        for rank, vec_id in enumerate(
            [
                duplicate_id
                for duplicate_id in range(0, 15, 3)
                if duplicate_id != query_id
            ][:4],
            1,
        )
    ]
    assert_same_rows(result_df.drop("score"), expected)


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (3, [4.0]),
        (None, [9.0, 9.0]),
    ]
    rows += enumerate(invalid_vectors, 4)
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA),
        "length",
        "score",
        "list_id",
        "rank",
    )
    expected = [
        (1, 1, 3, 4.0),
        (1, 2, 2, -2.0),
        (2, 1, 1, -2.0),
        (2, 2, 3, -8.0),
        (3, 1, 1, 4.0),
        (3, 2, 2, -8.0),
    ]
    assert_same_rows(VectorIndex.build(vectors_df).search(vectors_df, 5, 1), expected)


def test_search_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    single_row_df = make_vectors_df(spark, np.ones((1, 3)))
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        index = VectorIndex.build(vectors_df)
        assert (
            index.search(queries_df, 3, index.choose_probes(queries_df, 3)).count() == 0
        )


def test_candidate_is_pruned_after_first_block():
    # Both candidates are within the radius, but the first has all its distance in the first of eight blocks.
    candidates = np.zeros((2, 128), np.float32)
    candidates[0, 0], candidates[1] = 0.9, 0.9 / math.sqrt(128)
    blocks = np.split(np.zeros((1, 128), np.float32), 8, axis=1), np.split(
        candidates, 8, axis=1
    )
    assert prune_pairs(*blocks, np.ones(1, np.float32))[1].tolist() == [1]
