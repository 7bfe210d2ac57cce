"""Locality-sensitive hashing (LSH) for sparse vectors, and cosine similarity within a bucket.

Each vector gets a weighted MinHash signature, whose collision probability increases with similarity.
Vectors that match on all hashes of a band share a bucket. Larger collections use wider bands to keep
bucket sizes stable, and more bands to maintain recall. The cost is roughly O(n^1.24) in the size of
the collection (Indyk and Motwani, "Approximate nearest neighbors").
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from litdex.shipping import ship_package

# About 1 in 3 min-hashes collide at a cosine similarity of 0.5, and about 1 in 100 for unrelated texts.
_SIMILAR_COLLISION_ODDS = 3
_RANDOM_COLLISION_ODDS = 100

# Two-hash bands are selective enough for this many vectors; a pair at 0.5 collides in about five of this many bands.
_VECTORS_AT_TWO_HASHES = 1_000
_BANDS_AT_TWO_HASHES = 48

# Small enough for the words being processed to fit in the CPU cache.
_VECTORS_PER_CHUNK = 256
_WORDS_PER_MATMUL = 4_096

# Vectors are serialized as arrays of this record type for the shuffle to their buckets.
_ENTRY_DTYPE = np.dtype([("code", "<u4"), ("weight", "<f4")])


def choose_bands(n_vectors: int) -> np.ndarray:
    """Return the min-hash indices of each band, for a collection of up to ``n_vectors``.

    Hashes are reused evenly across bands, so tripling the number of bands needs only 48 more hashes.
    """
    extra_band_width = 0
    while _VECTORS_AT_TWO_HASHES * _RANDOM_COLLISION_ODDS**extra_band_width < n_vectors:
        extra_band_width += 1
    hash_pools = np.arange((2 + extra_band_width) * _BANDS_AT_TWO_HASHES).reshape(
        -1, _BANDS_AT_TWO_HASHES
    )
    return (
        np.random.default_rng(0)
        .permuted(
            hash_pools.repeat(_SIMILAR_COLLISION_ODDS**extra_band_width, axis=1), axis=1
        )
        .T
    )


def assign_lsh_buckets(vectors: DataFrame, bands: np.ndarray) -> DataFrame:
    """Convert unit vectors ``(id, codes, weights)``, with 64-bit word codes, to ``(id, vector, buckets)``.

    ``vector`` and ``buckets`` are each computed only when read, so the much larger ``buckets`` need not be materialized.
    """
    ship_package(vectors.sparkSession)

    @arrow_udf("binary")
    def serialize_vectors(codes: pa.Array, weights: pa.Array) -> pa.Array:
        return pa.array(
            [
                packed
                for chunk in _iter_chunks(codes, weights)
                for packed in _pack_vectors(chunk)
            ],
            pa.binary(),
        )

    @arrow_udf("array<bigint>")
    def compute_bucket_keys(codes: pa.Array, weights: pa.Array) -> pa.Array:
        keys = [
            row
            for chunk in _iter_chunks(codes, weights)
            for row in np.ascontiguousarray(_compute_lsh_buckets(chunk, bands))
        ]
        return pa.array(keys, pa.list_(pa.int64()))

    return vectors.select(
        "id",
        serialize_vectors("codes", "weights").alias("vector"),
        compute_bucket_keys("codes", "weights").alias("buckets"),
    )


def packed_cosines(
    vectors: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the float32 cosine similarity matrix between two sets of packed vectors, using only shared words."""
    packed = vectors.to_pylist()
    entries = np.frombuffer(b"".join(packed), _ENTRY_DTYPE)
    row_indices = np.arange(len(packed)).repeat(
        [len(vector) // _ENTRY_DTYPE.itemsize for vector in packed]
    )
    _, word_indices, word_counts = np.unique(
        entries["code"], return_inverse=True, return_counts=True
    )
    is_shared = word_counts > 1
    col_indices = np.where(is_shared, is_shared.cumsum() - 1, -1)[word_indices]
    n_columns = is_shared.sum()

    cosines = np.zeros((len(left), len(right)), np.float32)
    for block_start in range(0, n_columns, _WORDS_PER_MATMUL):
        dense = np.zeros(
            (len(packed), min(n_columns - block_start, _WORDS_PER_MATMUL)), np.float32
        )
        in_block = (col_indices >= block_start) & (
            col_indices < block_start + _WORDS_PER_MATMUL
        )
        dense[row_indices[in_block], col_indices[in_block] - block_start] = entries[
            "weight"
        ][in_block]
        cosines += dense[left] @ dense[right].T
    return cosines


def _iter_chunks(codes: pa.Array, weights: pa.Array) -> Iterator[pa.RecordBatch]:
    batch = pa.record_batch({"codes": codes, "weights": weights})
    return (
        batch.slice(start, _VECTORS_PER_CHUNK)
        for start in range(0, batch.num_rows, _VECTORS_PER_CHUNK)
    )


def _pack_vectors(batch: pa.RecordBatch) -> list[bytes]:
    entries = np.rec.fromarrays(
        [batch[name].flatten().to_numpy() for name in ("codes", "weights")]
    ).astype(_ENTRY_DTYPE)
    vectors = np.split(
        np.asarray(entries), batch["codes"].value_lengths().to_numpy().cumsum()[:-1]
    )
    return [vector.tobytes() for vector in vectors]


def _compute_lsh_buckets(batch: pa.RecordBatch, bands: np.ndarray) -> np.ndarray:
    hashes = _compute_weighted_min_hashes(batch, bands.max() + 1)
    buckets = np.zeros((len(bands), batch.num_rows), np.uint64)
    for hash_indices in bands.T:
        buckets = splitmix64(buckets) ^ hashes[hash_indices]
    return buckets.view(np.int64).T


def _compute_weighted_min_hashes(batch: pa.RecordBatch, n_seeds: int) -> np.ndarray:
    """For each seed and vector, return the hash of the word with the smallest exponential sample (rate = weight²)."""
    lengths = batch["codes"].value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    codes = batch["codes"].flatten().to_numpy().view(np.uint64)
    inverse_rates = batch["weights"].flatten().to_numpy() ** -2
    hashes = np.empty((n_seeds, batch.num_rows), np.uint64)
    for seed in range(len(hashes)):
        word_hashes = splitmix64(codes + np.uint64(seed))
        samples = -np.log(((word_hashes >> 32) + 0.5) / 2**32) * inverse_rates
        is_min = samples == np.minimum.reduceat(samples, offsets).repeat(lengths)
        hashes[seed] = np.maximum.reduceat(word_hashes * is_min, offsets)
    return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
