"""Approximate nearest neighbours by inner product, using an inverted file (IVF) index and adaptive dimension scans.

Each vector is assigned to its nearest centroid's inverted list, and a query probes its nearest lists. Small
lists are packed into groups, large ones are split, and each group's queries are split into blocks, so a
task gets a bounded number of vectors and queries regardless of skew. The set of neighbours is
approximate; their scores are exact.

Inputs have ``vec_id`` and ``embedding`` columns. Rows are dropped if the id is null or the vector is null,
zero or has a null or non-finite component. Rows are deduplicated by id, keeping the vector that sorts
first. Shorter vectors are zero-padded. Other columns are ignored.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    sqrt,
    zeroifnull,
)

from litdex.functions.arrays import sum_by
from litdex.llm.batches import add_columns, to_list_array, map_batches
from litdex.llm.cells import (
    Capacity,
    top_k_per_query,
    look_up,
    block_join,
    add_score_thresholds,
)
from litdex.llm.dimension_scan import (
    ROUNDING_TOLERANCE,
    PruningScan,
    Sphere,
    exact_scores,
)
from litdex.llm.sampling import bounded_sample
from litdex.operators.barriers import block_pushdown
from litdex.operators.ranking import first_per_key
from litdex.sources.scratch import materialize

_SAMPLE_PER_LIST = 32
_KMEANS_ITERATIONS = 8
_VALUES_PER_CHUNK = 1 << 16


class SearchMetrics(NamedTuple):
    """Accumulators for tuning a search: total dimensions over all pairs in the probed lists, and dimensions read."""

    offered: Accumulator
    read: Accumulator


@dataclass(frozen=True)
class VectorIndex:
    """IVF index of valid vectors as ``(vec_id, embedding, list_id)``, with its sphere transform and centroids."""

    rows: DataFrame
    geometry: Broadcast
    list_sizes: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, max_lists: int = 4_096, seed: int = 0
    ) -> "VectorIndex":
        """Index the ``n`` valid vectors into about ``sqrt(n)`` inverted lists, up to ``max_lists``.

        Centroids are fitted on a sample of 32 vectors per list. Only they and the sphere transform are broadcast.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        n_rows, dimensions, radius = valid_vectors.agg(
            count("*"), F.max(F.size("embedding")), F.max("length")
        ).first()
        sphere = Sphere.random(dimensions or 1, radius or 1.0, seed)
        n_lists = min(math.isqrt(n_rows), max_lists)
        sample = bounded_sample(
            valid_vectors, "vec_id", n_lists * _SAMPLE_PER_LIST, n_rows, seed
        ).toArrow()["embedding"]
        centroids = _fit_centroids(
            sphere.place_candidates(sphere.matrix(sample)), n_lists
        )
        geometry = vectors.sparkSession.sparkContext.broadcast((sphere, centroids))

        def assign_lists(embeddings: pa.Array) -> list[np.ndarray]:
            sphere, centroids = geometry.value
            return [
                (
                    sphere.place_candidates(sphere.matrix(embeddings)) @ centroids.T
                ).argmax(axis=1)
            ]

        rows = materialize(
            _add_embedding_columns(
                _deduplicate_vectors(valid_vectors), "list_id int", assign_lists
            )
        )
        list_sizes = dict(rows.groupBy("list_id").count().collect())
        return cls(
            rows,
            geometry,
            np.array([list_sizes.get(list_id, 0) for list_id in range(len(centroids))]),
        )

    def choose_probes(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        *,
        exclude_self: bool = True,
        sample_size: int = 256,
    ) -> int:
        """Return the minimum number of lists to probe to reach ``recall`` on a sample of the queries."""
        sample = _sample_queries(queries, sample_size, seed=1)
        ground_truth = (
            self._brute_force(sample, k, exclude_self)
            .select("query_id", "list_id")
            .toArrow()
        )
        if not len(ground_truth):
            return len(self.list_sizes)
        sphere, centroids = self.geometry.value
        similarities = (
            sphere.place_queries(sphere.matrix(sample["embedding"])) @ centroids.T
        )
        list_ranks = (-similarities).argsort(axis=1).argsort(axis=1) + 1
        required_probes = list_ranks[
            np.searchsorted(sample["vec_id"], ground_truth["query_id"]),
            ground_truth["list_id"].to_numpy(),
        ]
        return int(np.quantile(required_probes, recall, method="higher"))

    def measure_recall(
        self,
        queries: DataFrame,
        results: DataFrame,
        k: int,
        *,
        exclude_self: bool = True,
        sample_size: int = 256,
    ) -> float:
        """Return recall@k of ``results`` on a query sample drawn independently of the one in ``choose_probes``."""
        ground_truth = self._brute_force(
            _sample_queries(queries, sample_size, seed=2), k, exclude_self
        )
        with_hits = ground_truth.join(
            results.select("query_id", "vec_id", lit(1).alias("hit")),
            ["query_id", "vec_id"],
            "left",
        )
        return with_hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]

    def search(
        self,
        queries: DataFrame,
        k: int,
        n_probes: int,
        *,
        exclude_self: bool = True,
        vectors_per_task: int = 16_384,
        queries_per_task: int = 1_024,
        effort: SearchMetrics | None = None,
    ) -> DataFrame:
        """Return each query's top ``k`` as ``(query_id, rank, vec_id, score)``, breaking ties by the smaller id.

        A query probes more than ``n_probes`` lists if needed to get ``k`` candidates. With ``exclude_self``,
        the vector with the query's id is skipped. The group containing the nearest list is searched
        first, and the resulting score threshold is used to prune the remaining groups.
        """
        geometry = self.geometry
        list_to_group = _pack_lists(self.list_sizes, vectors_per_task)

        def scan_cell(query_block: pa.Table, candidates: pa.Table) -> dict:
            sphere, centroids = geometry.value
            self_indices = (
                pc.index_in(query_block["vec_id"], candidates["vec_id"])
                .fill_null(-1)
                .to_numpy()
            )
            matrices = sphere.matrix(query_block["embedding"]), sphere.matrix(
                candidates["embedding"]
            )
            thresholds = query_block["floor"].fill_null(-np.inf).to_numpy()
            scan = PruningScan(
                sphere,
                *matrices,
                thresholds,
                self_indices if exclude_self else np.full(len(query_block), -1),
                k,
            )
            scan.probe(
                centroids,
                candidates["list_id"].to_numpy(),
                query_block["reach"].to_numpy(),
            )
            if effort:
                effort.offered.add(scan.n_offered)
                effort.read.add(scan.n_read)
            rows, columns, scores = scan.leaders.results()
            return {
                "query_id": query_block["vec_id"].take(rows),
                "vec_id": candidates["vec_id"].take(columns),
                "score": scores,
            }

        def search_groups(group_queries: DataFrame) -> DataFrame:
            group_vectors = self.rows.withColumn(
                "group", look_up(list_to_group, "list_id")
            )
            group_sizes = np.bincount(list_to_group, self.list_sizes)
            capacity = Capacity(vectors_per_task, queries_per_task)
            schema = "query_id bigint, vec_id bigint, score double"
            return block_join(
                group_queries.drop("further"),
                group_vectors,
                group_sizes.astype(np.int64),
                capacity,
                scan_cell,
                schema,
            )

        routed = materialize(
            self._route(
                _deduplicate_vectors(_filter_valid_vectors(queries)),
                k,
                n_probes,
                list_to_group,
            )
        )
        first_pass = materialize(
            top_k_per_query(search_groups(routed.withColumn("floor", lit(-np.inf))), k)
        )
        second_pass = search_groups(
            add_score_thresholds(routed, first_pass, k).withColumn(
                "group", explode("further")
            )
        )
        return top_k_per_query(
            first_pass.drop("rank").unionByName(second_pass), k
        ).select("query_id", "rank", "vec_id", "score")

    def _route(
        self, queries: DataFrame, k: int, n_probes: int, list_to_group: np.ndarray
    ) -> DataFrame:
        """Add ``reach`` (similarity to the last probed centroid), the nearest ``group`` and ``further`` groups to probe."""
        geometry = self.geometry
        list_sizes = self.list_sizes
        group_starts = np.flatnonzero(np.diff(list_to_group, prepend=-1))

        def route_batch(embeddings: pa.Array) -> list:
            sphere, centroids = geometry.value
            similarities = sphere.place_queries(sphere.matrix(embeddings)) @ centroids.T
            probe_order = (-similarities).argsort(axis=1)
            rows = np.arange(len(embeddings))
            last_probe = (
                (list_sizes[probe_order].cumsum(axis=1) <= k)
                .sum(axis=1)
                .clip(n_probes - 1)
                .clip(0, len(centroids) - 1)
            )
            min_similarity = similarities[rows, probe_order[rows, last_probe]]
            nearest_group = list_to_group[probe_order[:, 0]]
            needs_probe = np.logical_or.reduceat(
                similarities >= min_similarity[:, None], group_starts, axis=1
            )
            needs_probe[rows, nearest_group] = False
            return [
                min_similarity,
                nearest_group,
                to_list_array(
                    np.nonzero(needs_probe)[1].astype(np.int32), needs_probe.sum(axis=1)
                ),
            ]

        return _add_embedding_columns(
            queries, "reach float, group int, further array<int>", route_batch
        )

    def _brute_force(self, sample: pa.Table, k: int, exclude_self: bool) -> DataFrame:
        """Return the exact neighbours and their list ids for a bounded query sample, using one full scan."""
        geometry = self.geometry
        query_ids = sample["vec_id"].to_numpy()
        queries = geometry.value[0].matrix(sample["embedding"])

        def search_batch(batch: pa.RecordBatch) -> Iterator[dict]:
            batch = batch.sort_by("vec_id")
            vec_ids = batch["vec_id"].to_numpy()
            vectors = geometry.value[0].matrix(batch["embedding"])
            top_indices = (-queries @ vectors.T).argsort(axis=1, kind="stable")[
                :, : k + 1
            ]
            rows = np.arange(len(queries)).repeat(top_indices.shape[1])
            columns = top_indices.ravel()
            yield {
                "query_id": query_ids[rows],
                "vec_id": vec_ids[columns],
                "list_id": batch["list_id"].take(columns),
                "score": exact_scores(queries, rows, vectors, columns),
            }

        candidates = map_batches(
            self.rows,
            "query_id bigint, vec_id bigint, list_id int, score double",
            search_batch,
        )
        return top_k_per_query(
            candidates.where("query_id != vec_id") if exclude_self else candidates, k
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    norm = sqrt(
        sum_by(col("embedding").cast("array<double>"), lambda value: value * value)
    )
    with_norms = block_pushdown(
        vectors.select(col("vec_id").cast("bigint"), "embedding", norm.alias("length")),
        "length",
    )
    # Spark orders NaN above infinity, so the upper bound also excludes NaN.
    return with_norms.where(
        isnotnull("vec_id") & (col("length") > 0) & (col("length") < math.inf)
    )


def _deduplicate_vectors(valid_vectors: DataFrame) -> DataFrame:
    return first_per_key(valid_vectors.drop("length"), ["vec_id"], ["embedding"])


def _add_embedding_columns(
    df: DataFrame, schema: str, compute: Callable[[pa.Array], list]
) -> DataFrame:
    return add_columns(
        df, schema, compute, col("embedding"), slab_size=_VALUES_PER_CHUNK
    )


def _sample_queries(queries: DataFrame, sample_size: int, seed: int) -> pa.Table:
    valid_queries = _deduplicate_vectors(_filter_valid_vectors(queries))
    return (
        bounded_sample(
            valid_queries, "vec_id", sample_size, valid_queries.count(), seed
        )
        .toArrow()
        .sort_by("vec_id")
    )


def _fit_centroids(points: np.ndarray, n_lists: int) -> np.ndarray:
    """Run spherical k-means on pre-shuffled points; return a single zero centroid if ``n_lists`` is 0."""
    if not n_lists:
        return np.zeros((1, points.shape[1]), np.float32)
    centroids = points[:n_lists]
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids * np.float32(ROUNDING_TOLERANCE)
        for chunk in np.array_split(points, len(points) // 1024 + 1):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _pack_lists(list_sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin-pack consecutive lists and return their group ids; a group exceeds ``capacity`` only if a single list does."""
    group_ids, group_id, group_size = [], 0, 0
    for size in list_sizes:
        if group_size and group_size + size > capacity:
            group_id, group_size = group_id + 1, 0
        group_ids.append(group_id)
        group_size += size
    return np.array(group_ids)
