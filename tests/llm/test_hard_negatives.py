import numpy as np
import pytest

from litdex.llm.cells import Capacity
from litdex.llm.hard_negatives import mine_hard_negatives
from litdex.llm.prefix_index import PrefixIndex
from tests.llm.corpus import add_conflicting_columns
from tests.llm.vectors import (
    LABELLED_VECTOR_SCHEMA,
    make_edge_case_rows,
    rank_by_similarity,
)
from tests.support import assert_same_rows


def compute_expected_negatives(anchors, rows):
    for anchor_id, vector, label in anchors:
        candidates = [
            row for row in rank_by_similarity(vector, rows) if row[1] != anchor_id
        ]
        for positive_score, positive_id, _ in [
            row for row in candidates if row[2] == label
        ][:5]:
            negatives = [
                row
                for row in candidates
                if row[2] != label
                and 50 * positive_score <= 100 * row[0] <= 95 * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(negatives[:3], 1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


@pytest.mark.parametrize("density", [1, 0.05])
@pytest.mark.parametrize("cosine", [0.45, 0, -0.2])
def test_prefix_index_prunes_candidates_without_false_negatives(density, cosine):
    rng = np.random.default_rng(1)
    vectors = np.floor(32 * rng.normal(size=(2_000, 64))) * (
        rng.random((2_000, 64)) < density
    )
    queries = vectors[:100]
    ratio = cosine * np.linalg.norm(vectors, axis=1).mean()
    min_scores = np.ceil(ratio * np.linalg.norm(queries, axis=1).clip(1))
    max_scores = min_scores + 20_000
    exact_scores = queries @ vectors.T
    index = PrefixIndex(vectors, ratio)

    query_ids, match_ids, scores = index.probe(
        queries,
        min_scores,
        max_scores,
        lambda query_ids, _: np.ones(len(query_ids), bool),
    )
    expected_pairs = set(
        zip(
            *np.nonzero(
                (exact_scores >= min_scores[:, None])
                & (exact_scores <= max_scores[:, None])
            )
        )
    )
    assert (
        expected_pairs
        and expected_pairs <= set(zip(query_ids, match_ids))
        and (scores == exact_scores[query_ids, match_ids]).all()
    )
    assert cosine <= 0 or (
        index.cuts.mean() < 54 and len(scores) < exact_scores.size / 20
    )
    assert sum(
        postings.values.size for postings in index.postings
    ) <= index.cuts.sum() * (1 if density == 1 else 0.3)


@pytest.mark.parametrize("dimensions", [1, 3, 17, 100])
@pytest.mark.parametrize("ratio", [-5, 0, 2, 9, 1_000])
def test_probe_returns_each_eligible_pair_once_across_dimensions_and_thresholds(
    dimensions, ratio
):
    rng = np.random.default_rng(dimensions)
    vectors = (
        rng.integers(-3, 4, (200, dimensions))
        * (rng.random((200, dimensions)) < rng.random((200, 1)))
    ) * 1.0
    queries = vectors[:40]
    min_scores = np.ceil(ratio * np.linalg.norm(queries, axis=1).clip(1))
    exact_scores = queries @ vectors.T
    expected_mask = (
        (exact_scores >= min_scores[:, None])
        & (exact_scores <= min_scores[:, None] + 60)
        & (np.indices(exact_scores.shape).sum(axis=0) % 3 > 0)
    )

    query_ids, match_ids, scores = PrefixIndex(vectors, ratio).probe(
        queries, min_scores, min_scores + 60, lambda a, b: (a + b) % 3 > 0
    )
    assert (
        len(set(zip(query_ids, match_ids))) == len(match_ids)
        and ((query_ids + match_ids) % 3 > 0).all()
    )
    assert (
        expected_mask[query_ids, match_ids].sum() == expected_mask.sum()
        and (scores == exact_scores[query_ids, match_ids]).all()
    )


def test_partitioned_mining_matches_brute_force(spark):
    rows = [
        *make_edge_case_rows(300),
        (700, [5, 5], "alone"),
        (702, [1, 2], "opposed"),
        (704, [-1, -2], "opposed"),
    ]
    invalid_rows = [
        (None, [1], "a"),
        (900, None, "a"),
        (902, [1, None], "a"),
        (904, [1], None),
        (0, [8], "a"),
        rows[8],
    ]
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(rows + invalid_rows, LABELLED_VECTOR_SCHEMA),
        "group",
        "score",
        "rank",
        "high",
        "count",
    )
    result_df = mine_hard_negatives(
        vectors_df.where("vec_id % 2 = 0"), vectors_df, capacity=Capacity(120, 300)
    )
    expected = list(
        compute_expected_negatives([row for row in rows if row[0] % 2 == 0], rows)
    )
    assert any(row[4] == 0 for row in expected) and any(
        0 < row[5] < 0.6 * row[4] for row in expected
    )
    assert_same_rows(result_df, expected)


def test_score_range_bounds_are_inclusive(spark):
    rows = [
        (0, [1], "a"),
        (1, [100], "a"),
        *((score, [score], "b") for score in (49, 50, 95, 96)),
    ]
    vectors_df = spark.createDataFrame(rows, LABELLED_VECTOR_SCHEMA)
    result_df = mine_hard_negatives(
        vectors_df.where("vec_id = 0"), vectors_df, n_positives=1
    )
    assert_same_rows(result_df, [(0, 1, 1, 95, 100, 95), (0, 1, 2, 50, 100, 50)])


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], LABELLED_VECTOR_SCHEMA)
    assert mine_hard_negatives(empty_df, empty_df).isEmpty()
