"""Exact top-k inner product search, using cover trees over the queries and the candidates.

The top of the tree is built on both inputs and partitions the space into regions, whose covering
radii are computed in Spark over all candidates. Each query first searches its most promising region.
The resulting k-th score determines which other regions it is routed to, and prunes the trees within
them. The result is always exact; the amount of pruning depends on how clustered the vectors are.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, size

from litdex.llm.batches import add_columns, to_list_array
from litdex.llm.cells import (
    Capacity,
    to_matrix,
    top_k_per_query,
    block_join,
    squared_norms,
    add_score_thresholds,
)
from litdex.llm.cover_tree import Balls, CoverTree, DualTreeSearch
from litdex.llm.integer_vectors import MIN_SCORE, prepare_vectors
from litdex.llm.sampling import bounded_sample
from litdex.sources.scratch import materialize

_SAMPLE_PER_REGION = 32
_MAX_SAMPLE_VALUES = 1 << 22
_VALUES_PER_CHUNK = 1 << 14


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own: bool = True,
    capacity: Capacity = Capacity(),
    max_sample: int = 32_768,
) -> DataFrame:
    """Return each query's ``k`` largest inner products as ``(query_id, rank, vec_id, score)``.

    Ties go to the smaller id. Both inputs need ``vec_id`` and an integer ``embedding``, as produced
    by ``quantise``; other columns are ignored. Rows with a null id, vector or component are dropped,
    as are vectors that could overflow a 64-bit score. Duplicate ids are resolved by keeping the
    smallest vector. Short and empty vectors are zero-padded. If there are fewer than ``k`` candidates,
    all are returned. ``exclude_own`` skips the candidate with the query's own id. ``max_sample`` caps
    the sample used to build the regions and does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = prepare_vectors(queries).drop("length")
    candidates = prepare_vectors(candidates).drop("length")
    regions = Regions.build(queries, candidates, capacity, max_sample)
    search_cell = partial(_search_cell, regions.dimensions, k, exclude_own)

    def search(routed_queries: DataFrame) -> DataFrame:
        schema = "query_id bigint, vec_id bigint, score bigint"
        cell_capacity = capacity.within_memory(regions.dimensions)
        return block_join(
            routed_queries,
            regions.members,
            regions.sizes,
            cell_capacity,
            search_cell,
            schema,
        )

    assigned_queries = materialize(regions.send_home(queries))
    first_pass = materialize(top_k_per_query(search(assigned_queries), k))
    second_pass = search(
        regions.send_further(add_score_thresholds(assigned_queries, first_pass, k))
    )
    return top_k_per_query(first_pass.drop("rank").unionByName(second_pass), k).select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class Regions:
    """The leaves of the top-level tree: all candidates with their ``group``, and each group's size and bounding ball."""

    members: DataFrame
    sizes: np.ndarray
    balls: Broadcast
    dimensions: int

    @classmethod
    def build(
        cls,
        queries: DataFrame,
        candidates: DataFrame,
        capacity: Capacity,
        max_sample: int,
    ) -> "Regions":
        """Build the top-level tree on a sample of both materialized inputs, with about one cell of vectors per leaf."""
        combined = candidates.unionByName(queries)
        sc = candidates.sparkSession.sparkContext
        n_rows, dimensions = combined.agg(
            count("*"), greatest(F.max(size("embedding")), lit(1))
        ).first()
        target_size = _SAMPLE_PER_REGION * (n_rows // capacity.vectors + 1)
        sample = bounded_sample(
            combined,
            "vec_id",
            min(target_size, max_sample, _MAX_SAMPLE_VALUES // dimensions),
            n_rows,
        )
        points = to_matrix(sample.toArrow()["embedding"], dimensions)
        tree = CoverTree(
            points if len(points) else np.zeros((1, dimensions)), _SAMPLE_PER_REGION
        )
        centres = sc.broadcast(tree.balls.centres[tree.n_children == 0])

        def find_nearest_centre(embeddings: pa.Array) -> list[np.ndarray]:
            vectors = to_matrix(embeddings, dimensions)
            nearest = (
                squared_norms(centres.value) - 2 * (vectors @ centres.value.T)
            ).argmin(axis=1)
            return [nearest, np.sqrt(squared_norms(vectors - centres.value[nearest]))]

        members = materialize(
            _add_embedding_columns(
                candidates, "group int, distance double", find_nearest_centre
            )
        )
        sizes = np.zeros(len(centres.value), np.int64)
        radii = np.zeros(len(centres.value))
        for group, *stats in (
            members.groupBy("group").agg(count("*"), F.max("distance")).collect()
        ):
            sizes[group], radii[group] = stats
        return cls(
            members.drop("distance"),
            sizes,
            sc.broadcast(Balls(centres.value, radii)),
            dimensions,
        )

    def send_home(self, queries: DataFrame) -> DataFrame:
        """Assign each query to the non-empty ``group`` with the highest-scoring centre, and set ``floor`` to null."""
        balls = self.balls
        is_empty = self.sizes == 0
        dimensions = self.dimensions

        def find_best_centre(embeddings: pa.Array) -> list[np.ndarray]:
            scores = to_matrix(embeddings, dimensions) @ balls.value.centres.T
            return [np.where(is_empty, -np.inf, scores).argmax(axis=1)]

        return _add_embedding_columns(
            queries, "group int", find_best_centre
        ).withColumn("floor", lit(None).cast("bigint"))

    def send_further(self, queries: DataFrame) -> DataFrame:
        """Replicate each query to every other ``group`` whose score upper bound is at least the query's ``floor``."""
        balls = self.balls
        has_members = self.sizes > 0
        dimensions = self.dimensions

        def find_groups_to_search(
            embeddings: pa.Array, assigned_groups: pa.Array, min_scores: pa.Array
        ) -> list[pa.Array]:
            upper_bounds = Balls(
                to_matrix(embeddings, dimensions), np.zeros(len(embeddings))
            ).ceilings(balls.value)
            should_search = (
                upper_bounds >= min_scores.fill_null(MIN_SCORE).to_numpy()[:, None]
            ) & has_members
            should_search[
                np.arange(len(assigned_groups)), assigned_groups.to_numpy()
            ] = False
            return [
                to_list_array(
                    np.nonzero(should_search)[1].astype(np.int32),
                    should_search.sum(axis=1),
                )
            ]

        routed = materialize(
            _add_embedding_columns(
                queries, "groups array<int>", find_groups_to_search, "group", "floor"
            )
        )
        return routed.withColumn("group", explode("groups")).drop("groups")


def _add_embedding_columns(
    df: DataFrame, schema: str, compute: Callable[..., list], *extra_cols: str
) -> DataFrame:
    return add_columns(
        df,
        schema,
        compute,
        *map(col, ("embedding", *extra_cols)),
        slab_size=_VALUES_PER_CHUNK,
    )


def _search_cell(
    dimensions: int, k: int, exclude_own: bool, block: pa.Table, part: pa.Table
) -> dict:
    self_indices = pc.index_in(block["vec_id"], part["vec_id"]).fill_null(-1).to_numpy()
    search = DualTreeSearch(
        to_matrix(block["embedding"], dimensions),
        to_matrix(part["embedding"], dimensions),
        block["floor"].fill_null(MIN_SCORE).to_numpy(),
        self_indices if exclude_own else np.full(len(block), -1),
        k,
    )
    query_idx, candidate_idx, scores = search.leaders.results()
    return {
        "query_id": block["vec_id"].take(query_idx),
        "vec_id": part["vec_id"].take(candidate_idx),
        "score": scores,
    }
