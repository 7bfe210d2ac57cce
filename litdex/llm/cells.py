"""Block-join queries and vectors in cells of bounded size, keeping the top-k results per query.

Both sides have a ``group`` ID. Within a group, vectors are hash-partitioned into parts and queries into
blocks. Each (block, part) combination forms a cell, so a skewed group is spread across many tasks.
Query-vector pairs are only materialised inside a cell, which emits just a few per query.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from litdex.llm.batches import parse_arrow_schema
from litdex.operators.barriers import repartition_for_explode
from litdex.operators.ranking import top_k
from litdex.shipping import ship_package

_MAX_VALUES_PER_SIDE = 1 << 23
_SENTINEL_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Capacity:
    """Target number of vectors and queries per cell. Does not affect the results of an exact search."""

    vectors: int = 8_192
    queries: int = 4_096

    def within_memory(self, dimensions: int) -> "Capacity":
        """Return a capacity capped to fit the memory budget for vectors of the given dimensionality."""
        max_rows = max(_MAX_VALUES_PER_SIDE // dimensions, 1)
        return Capacity(min(self.vectors, max_rows), min(self.queries, max_rows))


def count_group_sizes(df: DataFrame, n_groups: int) -> np.ndarray:
    """Return the row count of each ``group`` in ``range(n_groups)``."""
    counts = dict(df.groupBy("group").count().collect())
    return np.array([counts.get(group, 0) for group in range(n_groups)])


def look_up(values: np.ndarray, index_col: str) -> Column:
    """Return the element at ``index_col`` of a small integer array, inlined in the query plan as a literal."""
    return expr(f"array({', '.join(map(str, values))})")[col(index_col)]


def block_join(
    queries: DataFrame,
    vectors: DataFrame,
    group_sizes: np.ndarray,
    capacity: Capacity,
    compute: Callable[[pa.Table, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to every query block and vector part in the same group and return the resulting columns.

    Both sides must come from saved tables and are passed to ``compute`` sorted by ``vec_id``.
    ``group_sizes`` is the result of ``count_group_sizes`` on the vectors.
    """
    ship_package(queries.sparkSession)
    n_buckets = {
        "part": -(-group_sizes // capacity.vectors),
        "block": -(-count_group_sizes(queries, len(group_sizes)) // capacity.queries),
    }
    arrow_schema = parse_arrow_schema(schema)
    cell_keys = ("group", *n_buckets)

    def assign_cells(df: DataFrame, bucket_col: str, replica_col: str) -> DataFrame:
        bucket_count = look_up(n_buckets[bucket_col], "group")
        n_replicas = look_up(n_buckets[replica_col], "group")
        bucketed_df = df.where(n_replicas > 0).withColumn(
            bucket_col, pmod(xxhash64("vec_id"), bucket_count).cast("int")
        )
        return repartition_for_explode(
            bucketed_df.withColumn(
                replica_col, explode(sequence(lit(0), n_replicas - 1))
            ),
            *cell_keys,
        )

    def compute_cell(block: pa.Table, part: pa.Table) -> pa.Table:
        if not len(block) or not len(part):
            return arrow_schema.empty_table()
        return pa.table(
            compute(block.sort_by("vec_id"), part.sort_by("vec_id")),
            schema=arrow_schema,
        )

    blocks_df = assign_cells(queries, "block", "part")
    parts_df = assign_cells(vectors, "part", "block")
    return (
        blocks_df.groupBy(*cell_keys)
        .cogroup(parts_df.groupBy(*cell_keys))
        .applyInArrow(compute_cell, schema)
    )


def top_k_per_query(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring rows per ``query_id`` with their ``rank``, breaking ties by lowest ``vec_id``."""
    return top_k(scored_df, ["query_id"], [desc("score"), "vec_id"], k)


def add_score_thresholds(queries: DataFrame, top_k_df: DataFrame, k: int) -> DataFrame:
    """Add each query's score threshold as ``floor``: its ``k``-th score in ``top_k_df``, or null if it has fewer results."""
    thresholds_df = top_k_df.where(col("rank") == k).select(
        col("query_id").alias("vec_id"), col("score").alias("floor")
    )
    return queries.drop("floor").join(thresholds_df, "vec_id", "left")


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert a list array to a float64 matrix, truncating or zero-padding each row to ``dimensions``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


class TopKBuffer:
    """Tracks the top ``k`` candidates that meet each query's score threshold in a cell, breaking ties by lowest index."""

    def __init__(self, thresholds: np.ndarray, k: int):
        self._scores = thresholds[:, None].repeat(k, axis=1)
        self._entrants = np.full((len(thresholds), k), _SENTINEL_ID)

    @property
    def bars(self) -> np.ndarray:
        """Return each query's current threshold; a candidate that scores lower cannot enter its top k."""
        return self._scores[:, -1]

    def offer(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored candidates into the buffer. Each candidate must be offered at most once per query."""
        thresholds = self.bars[query_idx]
        qualifies = (scores > thresholds) | (
            (scores == thresholds) & (candidate_idx < self._entrants[query_idx, -1])
        )
        updated_queries = np.unique(query_idx[qualifies])
        k = self._scores.shape[1]
        query_idx = np.concatenate([query_idx[qualifies], updated_queries.repeat(k)])
        candidate_idx = np.concatenate(
            [candidate_idx[qualifies], self._entrants[updated_queries].ravel()]
        )
        scores = np.concatenate(
            [scores[qualifies], self._scores[updated_queries].ravel()]
        )
        order = np.lexsort([candidate_idx, -scores, query_idx])
        top_k_idx = order[
            np.searchsorted(query_idx[order], updated_queries)[:, None] + np.arange(k)
        ]
        self._entrants[updated_queries], self._scores[updated_queries] = (
            candidate_idx[top_k_idx],
            scores[top_k_idx],
        )

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, candidate index and score of each top-k entry."""
        query_idx, ranks = np.nonzero(self._entrants != _SENTINEL_ID)
        return (
            query_idx,
            self._entrants[query_idx, ranks],
            self._scores[query_idx, ranks],
        )
