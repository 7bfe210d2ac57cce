"""Find each vector's nearest neighbours among the vectors that share one of its hash buckets.

All pairs in a bucket are compared with a matrix product, and buckets with identical members are
deduplicated. A large bucket is split into blocks and each pair of blocks forms a cell, so no task holds
more than two blocks. A cell emits only the top k per vector, so the full set of pairs is never materialized.

Nearly all buckets hold a single vector. To find the rest, the keys are packed to about five bytes
each and shuffled once, and only the shared keys are expanded into rows.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    signum,
    size,
    struct,
    xxhash64,
)

from litdex.operators.barriers import repartition_for_explode
from litdex.operators.min_hash import splitmix64
from litdex.operators.ranking import top_k
from litdex.shipping import ship_package

# Takes a cell's vectors and the indices of its left and right sides, and returns their similarity matrix.
Comparison = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]

BLOCK_ROWS = 512

# Keys are 32-bit hashes within a group. About 1 in 4,000 unique keys collides, which costs an extra comparison.
_KEYS_PER_GROUP = 1 << 20
_VECTORS_PER_CHUNK = 4_096


def find_shared_buckets(vectors: DataFrame, n_keys: int | None = None) -> DataFrame:
    """Map ``(id, buckets)`` to ``(id, shared)``, listing ``(bucket, count)`` for each bucket with multiple members.

    Very similar vectors collide in most of their buckets, so buckets are deduplicated by a hash of their member ids.
    ``n_keys`` is the approximate total length of all ``buckets`` arrays. If omitted, it is computed in an extra scan.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    if n_keys is None:
        n_keys = vectors.agg(F.sum(size("buckets"))).first()[0] or 0
    n_groups = max(n_keys // _KEYS_PER_GROUP + 1, spark.sparkContext.defaultParallelism)
    packed = vectors.select("id", "buckets").mapInArrow(
        partial(_pack_batches, n_groups), "part int, ids binary, keys binary"
    )
    shared = packed.groupBy("part").applyInArrow(
        _find_shared_keys_in_group, "id bigint, bucket bigint, count bigint"
    )
    return shared.groupBy("id").agg(
        collect_set(struct("bucket", "count")).alias("shared")
    )


def top_k_in_buckets(
    vectors: DataFrame,
    compare: Comparison,
    k: int,
    least: float = -np.inf,
    n_keys: int | None = None,
) -> DataFrame:
    """Map ``(id, vector, buckets)`` to ``(id, other, similarity, rank)``, scanning the input twice.

    Each id gets its ``k`` nearest neighbours with similarity above ``least``. For ``n_keys`` see ``find_shared_buckets``.
    """
    ship_package(vectors.sparkSession)
    n_blocks = ceil(col("count") / BLOCK_ROWS)
    block = pmod(xxhash64("id"), n_blocks)
    partner_block = col("partner")
    cell_members = (
        vectors.join(find_shared_buckets(vectors, n_keys), "id")
        .select("id", "vector", inline("shared"))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .select(
            xxhash64(
                "bucket", F.least(block, partner_block), greatest(block, partner_block)
            ).alias("cell"),
            struct(
                "id", "vector", signum(block - partner_block).cast("int").alias("side")
            ).alias("member"),
        )
    )
    cells = (
        repartition_for_explode(cell_members, "cell")
        .groupBy("cell")
        .agg(collect_list("member").alias("members"))
    )
    candidates = cells.mapInArrow(
        partial(_top_k_in_cells, compare, k, least),
        "id bigint, other bigint, similarity double",
    )
    pairs = candidates.groupBy("id", "other").agg(
        F.max("similarity").alias("similarity")
    )
    return top_k(pairs, ["id"], [desc("similarity"), "other"], k)


def _pack_batches(
    n_groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _VECTORS_PER_CHUNK):
            yield _pack_chunk(
                n_groups, batch.slice(start, _VECTORS_PER_CHUNK).sort_by("id")
            )


def _pack_chunk(n_groups: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per group with the low 32 bits of each key's hash and the sorted ids, delta-encoded and compressed."""
    ids = chunk["id"].to_numpy()[chunk["buckets"].value_parent_indices().to_numpy()]
    hashes = splitmix64(chunk["buckets"].flatten().to_numpy().view(np.uint64))
    groups = ((hashes >> 32) % n_groups).astype(np.min_scalar_type(n_groups))
    order = np.argsort(groups, kind="stable")
    group_indices = np.split(order, np.bincount(groups).cumsum()[:-1])
    indices_by_group = {
        group: indices for group, indices in enumerate(group_indices) if len(indices)
    }
    id_deltas = (
        np.diff(ids[indices], prepend=0).astype("<i8").tobytes()
        for indices in indices_by_group.values()
    )
    return pa.record_batch(
        {
            "part": pa.array(list(indices_by_group), pa.int32()),
            "ids": pa.array(
                [pa.compress(deltas, "zstd", asbytes=True) for deltas in id_deltas],
                pa.binary(),
            ),
            "keys": pa.array(
                [
                    hashes[indices].astype("<u4").tobytes()
                    for indices in indices_by_group.values()
                ],
                pa.binary(),
            ),
        }
    )


def _find_shared_keys_in_group(packed: pa.Table) -> pa.Table:
    """Return ``(id, bucket, count)`` for each key that occurs more than once in the group."""
    keys = [np.frombuffer(blob, "<u4") for blob in packed["keys"].to_pylist()]
    id_deltas = (
        pa.decompress(blob, 8 * len(row_keys), "zstd")
        for blob, row_keys in zip(packed["ids"].to_pylist(), keys, strict=True)
    )
    ids = np.concatenate(
        [np.frombuffer(deltas, "<i8").cumsum() for deltas in id_deltas]
    )
    _, key_indices, counts = np.unique(
        np.concatenate(keys), return_inverse=True, return_counts=True
    )
    is_shared = counts[key_indices] > 1
    ids = ids[is_shared]
    key_indices = key_indices[is_shared]
    bucket_hashes = np.zeros(len(counts), np.uint64)
    # splitmix64 maps 0 to 0, so add 1 to make id 0 contribute to the bucket hash.
    np.add.at(
        bucket_hashes, key_indices, splitmix64(ids.view(np.uint64)) + np.uint64(1)
    )
    return pa.table(
        {
            "id": ids,
            "bucket": bucket_hashes.view(np.int64)[key_indices],
            "count": counts[key_indices],
        }
    )


def _top_k_in_cells(
    compare: Comparison, k: int, least: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell_results = [
            _top_k_in_cell(compare, k, least, cell.values) for cell in batch["members"]
        ]
        yield pa.record_batch(
            list(map(np.concatenate, zip(*cell_results, strict=True))),
            ["id", "other", "similarity"],
        )


def _top_k_in_cell(
    compare: Comparison, k: int, least: float, members: pa.StructArray
) -> list[np.ndarray]:
    ids = members.field("id").to_numpy()
    sides = members.field("side").to_numpy()
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    similarities = compare(members.field("vector"), left, right)
    similarities[ids[left, None] == ids[right]] = -np.inf

    def top_k_per_row(
        matrix: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
    ) -> list[np.ndarray]:
        top_indices = (
            np.argpartition(-matrix, k)[:, :k]
            if matrix.shape[1] > k
            else np.indices(matrix.shape)[1]
        )
        values = np.take_along_axis(matrix, top_indices, axis=1)
        rows, positions = np.nonzero(values > least)
        return [
            row_ids[rows],
            column_ids[top_indices[rows, positions]],
            values[rows, positions].astype(float),
        ]

    left_neighbours = top_k_per_row(similarities, ids[left], ids[right])
    if not sides.any():
        return left_neighbours
    return list(
        map(
            np.append,
            left_neighbours,
            top_k_per_row(similarities.T, ids[right], ids[left]),
        )
    )
