"""MaxScore pruning: find each query's top-k sums of term weights without shuffling the postings of common terms.

Rare terms provide a score threshold that at least ``k`` items reach. Terms whose upper bounds sum
to less than the threshold are non-essential: they cannot put an item in the top k by themselves, so
their postings count only for candidates found through other terms (Turtle and Flood, "Query
evaluation: strategies and optimizations").
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, zeroifnull

from litdex.functions.scoring import score_desc
from litdex.operators.ranking import top_k
from litdex.operators.sieves import apply_bloom_filter
from litdex.settings import MAX_GROUP_ROWS
from litdex.sources.scratch import materialize, materialize_with_metric

# A term is rare if it has at most this many postings per requested result.
_RARE_TERM_POSTINGS = 10

# Scores that differ by more than this never tie in ``score_desc``.
_TIE_TOLERANCE = 2e-6


def best_sums(
    terms: DataFrame,
    look_up: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    item: str,
    k: int,
    n_items: int | None = None,
) -> DataFrame:
    """Return ``(*keys, item, score, rank)`` for each query's top ``k`` items, breaking ties by lowest ``item``.

    ``terms`` has one row per query and term, with the query's ``keys``, the term's ``df``, and
    non-negative lower and upper bounds on its posting weights (``least`` and ``most``). ``look_up``
    joins any subset of these rows to their postings, adding ``item`` and ``weight``. Pruning is
    skipped when the total number of postings is small.
    """

    def top_k_by_score(postings: DataFrame) -> DataFrame:
        scores = postings.groupBy(*keys, item).agg(F.sum("weight").alias("score"))
        return top_k(scores, keys, [score_desc("score"), item], k, n_items)

    def get_postings(selected_terms: DataFrame) -> DataFrame:
        return look_up(selected_terms).select(*keys, item, "weight")

    terms, n_postings = materialize_with_metric(terms, F.sum("df"))
    if n_postings <= MAX_GROUP_ROWS.of(terms.sparkSession):
        return top_k_by_score(get_postings(terms))

    kth_rare_scores = top_k_by_score(
        get_postings(terms.where(col("df") <= _RARE_TERM_POSTINGS * k))
    ).where(col("rank") == k)
    lower_bounds = kth_rare_scores.select(*keys, "score").union(
        terms.where(col("df") >= k).select(*keys, "least")
    )
    flagged_terms = materialize(
        _rate(
            terms,
            lower_bounds.groupBy(*keys).agg(F.max("score").alias("threshold")),
            keys,
        )
    )

    # An item that matches only the weakest term can reach the top k only if it is in that term's own top k.
    is_essential = col("is_essential")
    is_weakest = col("is_weakest")
    essential_postings = materialize(
        get_postings(flagged_terms.where(is_essential & ~is_weakest))
    )
    weakest_top_k = top_k(
        get_postings(flagged_terms.where(is_essential & is_weakest)),
        keys,
        [score_desc("weight"), item],
        k,
        n_items,
    )
    candidates = essential_postings.select(*keys, item).union(
        weakest_top_k.select(*keys, item)
    )
    return top_k_by_score(
        essential_postings.unionByName(
            apply_bloom_filter(
                get_postings(flagged_terms.where(~is_essential | is_weakest)),
                candidates,
            )
        )
    )


def _rate(terms: DataFrame, thresholds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag each query's weakest term (lowest upper bound) and its essential terms.

    A term is essential if its upper bound plus those of all weaker terms reaches the threshold.
    """
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("most", desc("df"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return terms.join(thresholds, list(keys), "left").withColumns(
        {
            "is_essential": F.sum("most").over(cumulative_window)
            >= zeroifnull("threshold") - _TIE_TOLERANCE,
            "is_weakest": row_number().over(cumulative_window) == 1,
        }
    )
