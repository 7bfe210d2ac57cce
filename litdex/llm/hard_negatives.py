"""Mine hard negatives: rows with a different label that score just below an anchor's positives.

Positives and negatives are both found by a top-k search within score windows. Each round joins the
incomplete windows to all vectors at a threshold near each window's upper bound, where the index can
omit and prune the most. Windows that still need matches continue below that threshold, and the last
round uses their lower bound, so the result is exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from litdex.llm.batches import concat_ranges, find_runs
from litdex.llm.cells import (
    Capacity,
    TopKBuffer,
    to_matrix,
    count_group_sizes,
    block_join,
    squared_norms,
)
from litdex.llm.integer_vectors import (
    MIN_SCORE,
    ROUNDING_TOLERANCE,
    cast_for_exact_products,
    prepare_vectors,
)
from litdex.llm.prefix_index import PrefixIndex
from litdex.operators.ranking import top_k
from litdex.sources.scratch import materialize, materialize_with_metric

# Thresholds for every round except the last, as fractions of a window's upper bound.
_POSITIVE_THRESHOLD_RATIOS = (0.5, 0.25)
_NEGATIVE_THRESHOLD_RATIOS = (0.8, 0.65)

_N_LABEL_GROUPS = 1_024
_ANCHORS_PER_TILE = 512
_VECTORS_PER_TILE = 512

_WINDOW_KEYS = ["vec_id", "window_id"]
_MATCH_SCHEMA = "vec_id bigint, window_id bigint, found_id bigint, score bigint"


def mine_hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    capacity: Capacity = Capacity(),
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both inputs need ``vec_id``, ``label`` and an integer ``embedding``, as produced by ``quantise``;
    other columns are ignored. Rows are ranked by descending inner product with the anchor, with ties
    going to the smaller id. An anchor's positives are the top ``n_positives`` other rows with its label.
    Each positive gets up to ``n_negatives`` top rows with a different label that score within
    ``percent_range`` (inclusive) of its score. A positive that scores below 0 gets no negatives.

    Rows with a null id, label, vector or component are dropped, as are vectors that could overflow a
    64-bit score. Duplicate ids are resolved by keeping the smallest vector, then the smallest label.
    Short and empty vectors are zero-padded.
    """
    min_percent, max_percent = percent_range
    if min(n_positives, n_negatives) < 1 or not 0 <= min_percent < max_percent <= 100:
        raise ValueError(
            "The counts must be at least 1, and the percentages must rise from 0 to 100 at most."
        )
    anchors, vectors = (
        prepare_vectors(df.withColumn("label", col("label").cast("string")), "label")
        for df in (anchors, vectors)
    )
    dimensions, max_norm = (
        anchors.unionByName(vectors)
        .agg(F.max(size("embedding")), F.max("length"))
        .first()
    )
    threshold_join = _ThresholdJoin(
        anchors.drop("length"), vectors.drop("length"), dimensions or 1, capacity
    )

    max_score = ceil(col("length") * (max_norm or 0) * (1 + ROUNDING_TOLERANCE))
    positive_windows = anchors.select(
        "vec_id", lit(0).cast("bigint"), lit(MIN_SCORE), max_score
    )
    positives = threshold_join.fill(
        positive_windows, n_positives, _POSITIVE_THRESHOLD_RATIOS, same_label=True
    )
    positives = materialize(
        positives.selectExpr(
            "vec_id", "found_id AS window_id", "score AS positive_score"
        )
    )

    one_percent = col("positive_score").cast("decimal(21, 2)") / 100
    negative_windows = positives.select(
        *_WINDOW_KEYS,
        ceil(one_percent * min_percent).cast("bigint"),
        floor(one_percent * max_percent).cast("bigint"),
    )
    negatives = threshold_join.fill(
        negative_windows, n_negatives, _NEGATIVE_THRESHOLD_RATIOS, same_label=False
    )
    return negatives.join(positives, _WINDOW_KEYS).selectExpr(
        "vec_id AS anchor_id",
        "window_id AS positive_id",
        "rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


@dataclass(frozen=True)
class _ThresholdJoin:
    """A range join on the inner product of two materialized ``(vec_id, embedding, label)`` tables."""

    anchors: DataFrame
    vectors: DataFrame
    dimensions: int
    capacity: Capacity

    def fill(
        self,
        windows: DataFrame,
        n: int,
        threshold_ratios: Sequence[float],
        *,
        same_label: bool,
    ) -> DataFrame:
        """Return the top ``n`` ``(found_id, score, rank)`` for each anchor window ``(vec_id, window_id, low, high)``."""
        n_groups = _N_LABEL_GROUPS if same_label else 1
        group = pmod(xxhash64("label"), lit(n_groups)).cast("int")
        vectors = self.vectors.withColumn("group", group)
        sizes = count_group_sizes(vectors, n_groups)
        capacity = self.capacity.within_memory(self.dimensions)
        join_cell = partial(_join_cell, self.dimensions, n, same_label)

        def select_top_n(matches: DataFrame) -> DataFrame:
            return top_k(matches, _WINDOW_KEYS, [desc("score"), "found_id"], n)

        pending = self.anchors.join(
            windows.toDF(*_WINDOW_KEYS, "low", "high"), "vec_id"
        )
        pending = pending.withColumns(
            {"group": group, "top": col("high"), "missing": lit(n)}
        )
        round_results = []
        for threshold in [
            *(floor(col("top") * ratio) for ratio in threshold_ratios),
            col("low"),
        ]:
            incomplete = pending.where("missing > 0 AND low <= high")
            with_threshold = incomplete.withColumn(
                "threshold", greatest("low", least(threshold, "high"))
            )
            pending, n_pending = materialize_with_metric(with_threshold, count("*"))
            if round_results and not n_pending:
                break
            round_results.append(
                materialize(
                    select_top_n(
                        block_join(
                            pending, vectors, sizes, capacity, join_cell, _MATCH_SCHEMA
                        )
                    )
                )
            )
            updates = {
                "high": col("threshold") - 1,
                "missing": col("missing") - zeroifnull("count"),
            }
            with_counts = pending.join(
                round_results[-1].groupBy(*_WINDOW_KEYS).count(), _WINDOW_KEYS, "left"
            )
            pending = with_counts.withColumns(updates).drop("count")
        return select_top_n(reduce(DataFrame.unionByName, round_results))


def _join_cell(
    dimensions: int, n: int, same_label: bool, windows: pa.Table, part: pa.Table
) -> dict:
    """Find each window's top ``n`` matches in one partition, raising its threshold once it has ``n``."""
    run_starts, n_windows = find_runs(windows["vec_id"].to_numpy())
    block = windows.take(run_starts)
    upper_bounds = windows["high"].to_numpy()
    top_matches = TopKBuffer(windows["threshold"].to_numpy(), n)
    max_scores = np.maximum.reduceat(upper_bounds, run_starts)

    anchors = to_matrix(block["embedding"], dimensions)
    vectors = to_matrix(part["embedding"], dimensions)
    norms = np.sqrt(squared_norms(anchors)).clip(1)
    dimension_order = np.argsort(-squared_norms(vectors.T))
    anchors, vectors = cast_for_exact_products(
        anchors.take(dimension_order, axis=1), vectors.take(dimension_order, axis=1)
    )
    anchor_ids = block["vec_id"].to_numpy()
    ids = part["vec_id"].to_numpy()
    anchor_labels, labels = (
        pc.index_in(table["label"], part["label"]).fill_null(-1).to_numpy()
        for table in (block, part)
    )

    def is_eligible(
        anchor_tile: np.ndarray, start: int, anchor_idx: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        anchor_idx = anchor_tile[anchor_idx]
        rows = start + rows
        return ((labels[rows] == anchor_labels[anchor_idx]) == same_label) & (
            ids[rows] != anchor_ids[anchor_idx]
        )

    # A tile's lowest threshold limits what its index can omit, so group anchors with similar thresholds.
    threshold_order = np.argsort(
        np.minimum.reduceat(top_matches.bars, run_starts) / norms
    )
    for anchor_tile in np.array_split(
        threshold_order, -(-len(block) // _ANCHORS_PER_TILE)
    ):
        for start in range(0, len(part), _VECTORS_PER_TILE):
            vector_tile = slice(start, start + _VECTORS_PER_TILE)
            min_scores = np.minimum.reduceat(top_matches.bars, run_starts)[anchor_tile]
            index = PrefixIndex(
                vectors[vector_tile], (min_scores / norms[anchor_tile]).min()
            )
            anchor_idx, rows, scores = index.probe(
                anchors[anchor_tile],
                min_scores,
                max_scores[anchor_tile],
                partial(is_eligible, anchor_tile, start),
            )

            counts = n_windows[anchor_tile[anchor_idx]]
            window_idx, pair_idx = concat_ranges(
                run_starts[anchor_tile[anchor_idx]], counts
            ), np.arange(len(rows)).repeat(counts)
            in_range = scores[pair_idx] <= upper_bounds[window_idx]
            top_matches.offer(
                window_idx[in_range],
                start + rows[pair_idx[in_range]],
                scores[pair_idx[in_range]],
            )

    window_idx, rows, scores = top_matches.results()
    return {name: windows[name].take(window_idx) for name in _WINDOW_KEYS} | {
        "found_id": ids[rows],
        "score": scores,
    }
