"""Tests that LSH buckets stay small as a collection grows while similar vectors still share a bucket."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from litdex.operators import similarity
from litdex.operators.buckets import top_k_in_buckets, find_shared_buckets
from litdex.operators.min_hash import choose_bands, assign_lsh_buckets, packed_cosines
from litdex.sources.scratch import materialize
from tests.support import measure_io_bytes

N_WORDS, N_SHARED, VOCABULARY = 40, 21, 2_000


def make_similar_vector_pairs(spark, n_vectors):
    """Generate pairs of random unit vectors (ids 2i and 2i + 1) with cosine similarity just above 0.5."""
    rng, codes = np.random.default_rng(5), []
    for _ in range(n_vectors // 2):
        words = (
            rng.choice(VOCABULARY, 2 * N_WORDS - N_SHARED, replace=False) * 1_000_003
        )
        codes += [words[:N_WORDS], words[-N_WORDS:]]
    weights = [np.full(N_WORDS, N_WORDS**-0.5)] * n_vectors
    return spark.createDataFrame(
        pa.table({"id": np.arange(n_vectors), "codes": codes, "weights": weights})
    )


def count_candidate_pairs(vectors, bands):
    buckets = find_shared_buckets(
        materialize(assign_lsh_buckets(vectors, bands))
    ).select(inline("shared"))
    return buckets.agg(F.sum(col("count") - 1)).first()[0] // 2


@pytest.mark.parametrize(
    ("n_vectors", "shape"),
    [(0, (48, 2)), (1000, (48, 2)), (1001, (144, 3)), (10**9, (1296, 5))],
)
def test_bands_widen_with_collection_size_and_use_hashes_evenly(n_vectors, shape):
    bands = choose_bands(n_vectors)
    assert bands.shape == shape
    assert set(np.bincount(bands.ravel())) == {len(bands) // 48}


@pytest.mark.parametrize("planned_for", [10**3, 10**5, 10**9])
def test_recall_near_similarity_threshold_is_high_at_every_band_width(
    spark, planned_for
):
    bucketed_df = materialize(
        assign_lsh_buckets(
            make_similar_vector_pairs(spark, 400), choose_bands(planned_for)
        )
    )
    matches = top_k_in_buckets(bucketed_df, packed_cosines, k=1, least=0.5).collect()
    assert all(row.other == row.id ^ 1 for row in matches)
    assert len(matches) >= 0.95 * 400


def test_candidate_pairs_grow_roughly_linearly_with_collection_size(spark):
    small_df = make_similar_vector_pairs(spark, 600)
    large_df = make_similar_vector_pairs(spark, 6_000)
    n_pairs = count_candidate_pairs(small_df, choose_bands(600))
    assert count_candidate_pairs(large_df, choose_bands(6_000)) < 15 * n_pairs
    assert count_candidate_pairs(large_df, choose_bands(600)) > 50 * n_pairs


def test_buckets_with_identical_members_are_deduplicated(spark, either_plan):
    rows = [
        (1, [10, 11, 12, 13]),
        (2, [10, 11, 12, 14]),
        (3, [12, 15]),
        (4, [16]),
        (5, []),
    ]
    shared = dict(
        find_shared_buckets(
            spark.createDataFrame(rows, "id bigint, buckets array<bigint>")
        ).collect()
    )
    assert {
        row_id: sorted(size for _, size in buckets)
        for row_id, buckets in shared.items()
    } == {1: [2, 3], 2: [2, 3], 3: [3]}
    assert set(shared[3]) < set(shared[1]) == set(shared[2])


@pytest.mark.parametrize("n_keys", [None, 10**9])
def test_packed_keys_produce_same_buckets_as_group_by(spark, n_keys):
    rng = np.random.default_rng(3)
    ids = [-(2**63), 2**63 - 1, *range(-3_000, 3_000)]
    rows = [(row_id, rng.choice(20_000, 3, replace=False).tolist()) for row_id in ids]
    for row_id, keys in rows:
        keys += [
            key
            for key, members in ((-1, (0, 1, 2)), (-2, (1, 2)), (-3, ids[:2]))
            if row_id in members
        ]
    expected, actual = {}, {}
    for row_id, keys in rows:
        for key in keys:
            expected.setdefault(key, []).append(row_id)
    bucketed_df = spark.createDataFrame(
        rows, "id bigint, buckets array<bigint>"
    ).coalesce(1)
    for row_id, bucket, count in (
        find_shared_buckets(bucketed_df, n_keys)
        .select("id", inline("shared"))
        .collect()
    ):
        actual.setdefault(bucket, {})[row_id] = count
    assert all(set(members.values()) == {len(members)} for members in actual.values())
    assert set(map(frozenset, actual.values())) == {
        frozenset(members) for members in expected.values() if len(members) > 1
    }


def test_io_bytes_per_band_stay_low_for_large_collections(spark, monkeypatch):
    bands, n_books = choose_bands(10**9), 2_000
    monkeypatch.setattr(similarity, "choose_bands", lambda _: bands)
    words = np.random.default_rng(4).integers(5_000, size=(n_books, 20))
    words[1:100:2, 1:] = words[:100:2, 1:]
    books = [
        (file_id, " ".join(f"w{word}" for word in book_words))
        for file_id, book_words in enumerate(words)
    ]
    books_df = spark.createDataFrame(books, ["file_id", "abstract"])
    matches, n_bytes = measure_io_bytes(
        spark, lambda: similarity.recommend_similar_documents(books_df).collect()
    )
    assert sorted(row[:2] for row in matches) == [
        (file_id, file_id ^ 1) for file_id in range(100)
    ]
    assert n_bytes < 8 * n_books * len(bands)
