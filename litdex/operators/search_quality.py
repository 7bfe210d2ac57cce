"""Evaluate the plain search against its own exhaustive ranking and against manual relevance judgments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_get,
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    log2,
    min_by,
    sequence,
    try_divide,
)

from litdex.operators.abstract_search import (
    QUERY_FILE_KEY,
    DEFAULT_TOP_K,
    top_k_by_score,
    score_all_matches,
    score_candidates,
    with_tfidf_score,
)
from litdex.operators.document_index import DocumentIndex
from litdex.operators.joins import skew_join
from litdex.operators.ranking import rank_within, top_k
from litdex.sources.scratch import materialize, materialize_with_metric

FIRST_PAGE_SIZE = 10


def measure_candidate_recall(
    index: DocumentIndex,
    queries: DataFrame,
    n_candidates: int = DEFAULT_TOP_K,
    k: int = FIRST_PAGE_SIZE,
) -> DataFrame:
    """Return per-query recall: how many of the exact top ``k`` books are among the top ``n_candidates`` candidates."""
    scores = score_all_matches(index, queries).select(*QUERY_FILE_KEY, "score")
    hits = materialize(
        score_candidates(index, queries)
        .join(scores, list(QUERY_FILE_KEY), "left")
        .fillna(0.0, "score")
    )
    candidates = top_k_by_score(hits, "weight", n_candidates).select(
        *QUERY_FILE_KEY, lit(True).alias("kept")
    )
    recall_stats = (
        top_k_by_score(hits, "score", k)
        .join(candidates, list(QUERY_FILE_KEY), "left")
        .groupBy("query_id")
        .agg(
            count("*").cast("int").alias("n_ideal"),
            count("kept").cast("int").alias("n_kept"),
            (count("kept") / count("*")).alias("recall"),
            min_by("file_id", "rank").alias("best_file_id"),
        )
    )
    hit_counts = hits.groupBy("query_id").agg(count("*").alias("n_hits"))
    report = (
        queries.select("query_id")
        .join(hit_counts, "query_id", "left")
        .join(recall_stats, "query_id", "left")
    )
    return report.fillna(0, ["n_hits", "n_ideal", "n_kept"])


def score_graded_pairs(
    index: DocumentIndex, queries: DataFrame, judgments: DataFrame
) -> DataFrame:
    """Return each graded query-book pair with its TF-IDF ``score`` and the book's stored fields.

    ``gain`` is the mean grade, and ``held_out`` is true if any grade is outside the training fold.
    """
    pairs = (
        judgments.where(isnotnull("grade"))
        .groupBy(*QUERY_FILE_KEY)
        .agg(
            avg("grade").alias("gain"),
            bool_or(col("fold") != "train").alias("held_out"),
        )
    )
    pairs_with_text = skew_join(
        pairs, queries.select("query_id", "query_text"), ["query_id"]
    )
    return with_tfidf_score(index, queries, pairs_with_text).where(
        col("kind") == "book"
    )


def measure_ndcg(pairs: DataFrame, k: int = FIRST_PAGE_SIZE) -> DataFrame:
    """Return the per-query normalised discounted cumulative gain (NDCG) of graded pairs ranked by ``score``."""
    pairs = materialize(pairs.select(*QUERY_FILE_KEY, "gain", "score"))
    dcg = F.sum(col("gain") / log2(col("rank") + 1))
    actual = top_k_by_score(pairs, "score", k).groupBy("query_id").agg(dcg.alias("dcg"))
    ideal = (
        top_k(pairs, ["query_id"], [desc("gain")], k)
        .groupBy("query_id")
        .agg(dcg.alias("ideal_dcg"))
    )
    pair_counts = pairs.groupBy("query_id").agg(count("*").alias("n_judged"))
    return (
        pair_counts.join(actual, "query_id")
        .join(ideal, "query_id")
        .withColumn("ndcg", try_divide("dcg", "ideal_dcg"))
    )


def measure_pairwise_accuracy(
    pairs: DataFrame, *score_columns: str, max_group_rows: int | None = None
) -> dict[str, float]:
    """Return, per score column, the fraction of same-query book pairs where the higher gain has the higher score.

    Tied scores count as half. No self-join is needed: the ranks of two distinct gains have exactly one highest
    differing bit, and for each bit the comparisons are counted from rank sums, as in the Mann-Whitney U test.
    """
    distinct_gains = pairs.select("query_id", "gain").distinct()
    gain_levels, max_level = materialize_with_metric(
        rank_within(
            distinct_gains, ["query_id"], ["gain"], max_group_rows
        ).withColumnRenamed("rank", "level"),
        F.max("level"),
    )
    group_key = ["method", "query_id", "bit", "higher_bits"]
    scores_by_bit = (
        skew_join(
            pairs.unpivot(
                [*QUERY_FILE_KEY, "gain"], list(score_columns), "method", "value"
            ),
            gain_levels,
            ["query_id", "gain"],
        )
        .withColumn(
            "bit", explode(sequence(lit(0), lit(max(max_level.bit_length() - 1, 0))))
        )
        .withColumns(
            {
                "higher_bits": expr("shiftright(level, bit + 1)"),
                "better": bit_get("level", "bit"),
            }
        )
    )
    tie_groups = (
        rank_within(scores_by_bit, group_key, ["value", "file_id"], max_group_rows)
        .groupBy(*group_key, "value")
        .agg(
            avg("rank").alias("rank"),
            F.sum("better").alias("n_better"),
            count("*").alias("n_books"),
        )
    )
    n_better = F.sum("n_better").cast("double")
    comparison_counts = tie_groups.groupBy(*group_key).agg(
        (F.sum(col("rank") * col("n_better")) - n_better * (n_better + 1) / 2).alias(
            "agreeing"
        ),
        (n_better * (F.sum("n_books") - n_better)).alias("compared"),
    )
    return dict(
        comparison_counts.groupBy("method")
        .agg(try_divide(F.sum("agreeing"), F.sum("compared")))
        .collect()
    )
