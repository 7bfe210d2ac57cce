"""Approximate aggregations using small mergeable sketches, where exact results would shuffle every word."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    lower,
    percentile_approx,
    posexplode_outer,
    sort_array,
    split,
    zeroifnull,
)

from litdex.functions.arrays import null_to_empty_array
from litdex.functions.normalise import null_to_unknown
from litdex.functions.text import floor_to_decade, split_lowercase_words, split_terms
from litdex.operators.barriers import block_pushdown
from litdex.operators.document_index import explode_abstract_words
from litdex.operators.heavy_hitters import find_heavy_hitters
from litdex.operators.joins import skew_join
from litdex.operators.word_lists import WordList

# HyperLogLog sketches of 2**14 registers: at most 8 kB each, with a standard error below 1%.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000


def estimate_vocabulary(books: DataFrame) -> DataFrame:
    """Estimate the distinct word count of abstracts per decade, and for ``all`` books by merging the sketches."""
    period = null_to_unknown(floor_to_decade(col("year_number")).cast("string"))
    abstracts = books.select(period.alias("period"), "abstract")
    period_stats = (
        abstracts.select(
            "period",
            posexplode_outer(split_lowercase_words(col("abstract"))).alias(
                "place", "word"
            ),
        )
        .groupBy("period")
        .agg(
            count_if(zeroifnull("place") == 0).alias("n_books"),
            count("word").alias("n_words"),
            hll_sketch_agg("word", _HLL_BITS).alias("sketch"),
        )
    )
    zero_totals = books.sparkSession.sql(
        "SELECT 'all' AS period, 0 AS n_books, 0 AS n_words"
    )
    return (
        period_stats.withColumn("period", explode(array("period", lit("all"))))
        .unionByName(zero_totals, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("n_books").alias("n_books"),
            F.sum("n_words").alias("n_words"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct_words"),
        )
    )


def estimate_frequent_words(
    books: DataFrame, stop_words: WordList, inverse_support: int = 1_000
) -> DataFrame:
    """Find, in one pass, every word whose relative frequency in the abstracts is at least ``1 / inverse_support``.

    The sketch is sized so that the count error is at most a quarter of that threshold. Words with
    as little as half the threshold frequency may therefore be reported too.
    """
    heavy_hitters = (
        find_heavy_hitters(
            explode_abstract_words(books),
            col("word"),
            2 * inverse_support,
            24 * inverse_support,
        )
        .select(
            inline("heaviest").alias("word", "approx_count"),
            col("total").alias("total_words"),
        )
        .where(col("approx_count") >= 0.75 * col("total_words") / inverse_support)
    )
    return stop_words.flag_listed(heavy_hitters, "word", "is_stop_word")


def estimate_page_quantiles(books: DataFrame) -> DataFrame:
    """Return each genre's exact page count range and approximate 10th, 50th and 90th percentiles."""
    books_with_pages = block_pushdown(books, "page_count").where(
        isnotnull("page_count")
    )
    genre_stats = books_with_pages.groupBy(
        null_to_unknown(lower("genre")).alias("genre")
    ).agg(
        count("*").alias("n_books"),
        F.min("page_count").alias("min_pages"),
        F.max("page_count").alias("max_pages"),
        percentile_approx("page_count", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_columns = {
        name: col("quantiles")[i] for i, name in enumerate(("p10", "p50", "p90"))
    }
    return genre_stats.withColumns(quantile_columns).drop("quantiles")


def sketch_postings(postings: DataFrame) -> DataFrame:
    """Aggregate ``(term, file_id)`` postings into one bounded-size HyperLogLog ``sketch`` of file ids per term."""
    return postings.groupBy("term").agg(
        hll_sketch_agg("file_id", _HLL_BITS).alias("sketch")
    )


def estimate_hits(sketches: DataFrame, queries: DataFrame) -> DataFrame:
    """Estimate how many files contain any term of each query, using only the term sketches.

    Each distinct term set is estimated once, so queries with the same terms get the same estimate.
    """
    term_set = sort_array(
        array_distinct(null_to_empty_array(split_terms(col("query_text"))))
    )
    query_term_sets = queries.select(
        "query_id", array_join(term_set, " ").alias("term_set")
    )
    lookup_terms = (
        query_term_sets.select("term_set")
        .distinct()
        .withColumn("term", explode(split("term_set", " ")))
    )
    estimates = (
        skew_join(sketches, lookup_terms, ["term"], right_repeats=True)
        .groupBy("term_set")
        .agg(
            count("*").cast("int").alias("n_known_terms"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_hits"),
        )
    )
    return (
        skew_join(query_term_sets, estimates, ["term_set"], "left")
        .drop("term_set")
        .fillna(0)
    )
