"""Run a batch of fielded searches, combining terms within a clause with OR and clauses with AND."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    inline_outer,
    isnotnull,
    map_from_entries,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from litdex.functions.arrays import count_occurrences, null_to_empty_array, sum_by
from litdex.functions.clauses import keyword_clauses, split_clauses
from litdex.functions.normalise import null_to_unknown
from litdex.functions.text import empty_to_null, split_words, collapse_whitespace
from litdex.operators.bitmaps import intersect_sets
from litdex.operators.joins import skew_join, with_group_share
from litdex.operators.max_score import best_sums
from litdex.operators.ranking import rank_within
from litdex.operators.record_index import TERM_KEY, RecordIndex
from litdex.operators.records import DISPLAY_COLUMNS
from litdex.operators.syntax_search import match_records
from litdex.sources.scratch import materialize

# Maximum number of top-ranked records returned by a single-field search.
MAX_RESULTS_PER_CLAUSE = 100_000

# A query is ranked by its keywords only if it contains this exact marker: a keyword clause after another clause.
_RANKING_MARKER = ";kw"

_CLAUSE_COLUMNS = ("query_id", "n_clauses", "clause_no")
_FACET_COLUMNS = ("genre", "country")


def explode_clauses(queries: DataFrame) -> DataFrame:
    """Explode ``(query_id, query_text)`` into one row per clause, each with its query's ``n_clauses``."""
    parsed = queries.select(
        "query_id", split_clauses(col("query_text")).alias("clauses")
    )
    clauses = parsed.select(
        "query_id", size("clauses").alias("n_clauses"), inline_outer("clauses")
    )
    return clauses.where(isnotnull("clause_no"))


def search(index: RecordIndex, queries: DataFrame) -> DataFrame:
    """Return every book, identified by title and author, that matches all clauses of a query.

    Each book is represented by its matching record with the lowest ID. Books are ranked by how
    often the query's keywords occur in that record, then by title and author.
    """
    return _rank_books(index, queries, _look_up_clause_hits(index, queries))


def search_with_operators(index: RecordIndex, queries: DataFrame) -> DataFrame:
    """Like ``search``, but each clause supports the full query syntax of ``litdex.functions.syntax``.

    Operators are evaluated per record, so a clause with only exclusions matches nothing.
    """
    clauses = explode_clauses(queries).select(
        struct(*_CLAUSE_COLUMNS), "clause_text", "field"
    )
    hits = match_records(index, clauses.toDF("query_id", "query_text", "search_field"))
    return _rank_books(
        index, queries, hits.select("query_id.*", "record_id", "book_id")
    )


def find_records_matching_all_clauses(
    index: RecordIndex, queries: DataFrame
) -> DataFrame:
    """Return ``(query_id, record_id, title, author)`` where a single record matches all clauses."""
    matches = (
        index.look_up(_explode_clause_terms(queries))
        .groupBy("query_id", "n_clauses", "record_id")
        .agg(count_distinct("clause_no").alias("n_met"))
        .where(col("n_met") == col("n_clauses"))
    )
    return index.with_book(matches).select("query_id", "record_id", "title", "author")


def rank_clauses(
    index: RecordIndex, queries: DataFrame, k: int = MAX_RESULTS_PER_CLAUSE
) -> DataFrame:
    """Return the top ``k`` records by BM25 score for each clause, evaluated independently."""
    query_terms = explode_clauses(queries).select(
        "query_id", "clause_no", "field", explode("terms").alias("term")
    )
    clause_key = ["query_id", "clause_no"]
    postings = materialize(index.weighted_postings(query_terms).drop("positions"))
    weight_bounds = postings.groupBy(*TERM_KEY).agg(
        count("*").alias("df"),
        F.min("weight").alias("least"),
        F.max("weight").alias("most"),
    )
    term_stats = skew_join(weight_bounds, query_terms, TERM_KEY, right_repeats=True)
    look_up = partial(skew_join, postings, on=TERM_KEY, right_repeats=True)
    top_records = best_sums(
        term_stats, look_up, clause_key, "record_id", k, index.n_records
    )
    return top_records.select(*clause_key, "record_id", "rank", "score")


def explain_matches(index: RecordIndex, queries: DataFrame) -> DataFrame:
    """Return each query's hit count per clause, number of matching books, and the reason for an empty result."""
    hits = materialize(_look_up_clause_hits(index, queries).distinct())
    clause_hit_counts = (
        hits.groupBy("query_id", "clause_no")
        .count()
        .groupBy("query_id")
        .agg(
            map_from_entries(collect_list(struct("clause_no", "count"))).alias("counts")
        )
    )
    book_counts = (
        _find_matching_books(hits).groupBy("query_id").agg(count("*").alias("n_books"))
    )
    clause_numbers = null_to_empty_array(split_clauses(col("query_text"))["clause_no"])
    query_stats = (
        queries.join(clause_hit_counts, "query_id", "left")
        .join(book_counts, "query_id", "left")
        .select(
            "query_id",
            transform(
                clause_numbers, lambda clause_no: zeroifnull(col("counts")[clause_no])
            ).alias("clause_hits"),
            zeroifnull("n_books").alias("n_books"),
        )
    )
    outcome = (
        when(size("clause_hits") == 0, "no_clauses")
        .when(array_contains("clause_hits", 0), "clause_without_hits")
        .when(col("n_books") == 0, "no_common_book")
        .otherwise("found")
    )
    return query_stats.withColumn("outcome", outcome)


def count_facets(results: DataFrame) -> DataFrame:
    """Compute genre and country facet counts for the results of ``search``."""
    values = results.unpivot(
        ["query_id", "rank"], list(_FACET_COLUMNS), "facet", "value"
    )
    normalised_value = null_to_unknown(empty_to_null(collapse_whitespace(col("value"))))
    counts = values.groupBy("query_id", "facet", normalised_value.alias("value")).agg(
        count("*").alias("n_books"), F.min("rank").alias("best_rank")
    )
    with_share = with_group_share(
        materialize(counts), "n_books", ["query_id", "facet"], "share"
    )
    return with_share.select(
        "query_id", "facet", "value", "n_books", "share", "best_rank"
    )


def _explode_clause_terms(queries: DataFrame) -> DataFrame:
    return explode_clauses(queries).select(
        *_CLAUSE_COLUMNS, "field", explode(array_distinct("terms")).alias("term")
    )


def _look_up_clause_hits(index: RecordIndex, queries: DataFrame) -> DataFrame:
    return index.look_up_books(_explode_clause_terms(queries)).select(
        *_CLAUSE_COLUMNS, "record_id", "book_id"
    )


def _find_matching_books(hits: DataFrame) -> DataFrame:
    """Return ``(query_id, record_id)`` with the lowest matching record ID of each book that matches every clause.

    The materialized hits are intersected as bitmaps of book IDs, so no stored columns are fetched for non-matching books.
    """
    matches = intersect_sets(hits, "query_id", "clause_no", "n_clauses", "book_id")
    return (
        matches.groupBy("query_id", "book_id")
        .agg(F.min("record_id").alias("record_id"))
        .drop("book_id")
    )


def _rank_books(index: RecordIndex, queries: DataFrame, hits: DataFrame) -> DataFrame:
    query_text = col("query_text")
    query_keywords = split_words(
        array_join(keyword_clauses(query_text)["clause_text"], " ")
    )
    ranked_queries = queries.where(query_text.contains(_RANKING_MARKER)).select(
        "query_id", query_keywords.alias("words")
    )
    books = index.with_stored(
        _find_matching_books(materialize(hits)), *DISPLAY_COLUMNS, "keywords"
    )
    score = sum_by(
        null_to_empty_array(col("words")),
        lambda word: count_occurrences(col("keywords"), word),
    ).cast("bigint")
    scored = skew_join(books, ranked_queries, ["query_id"], "left").select(
        "query_id", "record_id", score.alias("score"), *DISPLAY_COLUMNS
    )
    ranked = rank_within(
        scored, ["query_id"], [desc("score"), "title", "author"], index.n_records
    )
    return ranked.select("query_id", "record_id", "rank", "score", *DISPLAY_COLUMNS)
