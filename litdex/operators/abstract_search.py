"""Run a batch of free-text ``(query_id, query_text)`` searches against the document index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    zeroifnull,
)

from litdex.functions.arrays import count_occurrences, null_to_empty_array, sum_by
from litdex.functions.scoring import score_desc, log_tf, idf
from litdex.functions.snippets import best_snippet
from litdex.functions.text import split_lowercase_words, split_words
from litdex.operators.barriers import block_pushdown
from litdex.operators.document_index import (
    ABSTRACT_FIELD,
    NAME_FIELDS,
    STORED_COLUMNS,
    WRITER_FIELD,
    DocumentIndex,
    explode_abstract_words,
)
from litdex.operators.joins import skew_join
from litdex.operators.max_score import best_sums
from litdex.operators.ranking import top_k
from litdex.sources.scratch import materialize

# Default number of books returned per query.
DEFAULT_TOP_K = 100

QUERY_FILE_KEY = ("query_id", "file_id")


def search_tfidf(
    index: DocumentIndex, queries: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Retrieve each query's top ``k`` candidates from the postings and rerank them by TF-IDF.

    The result has ``query_id``, ``rank``, ``score`` and the book's stored fields.
    """
    candidates = get_top_candidates(index, queries, k).select(*QUERY_FILE_KEY)
    return top_k_by_score(with_tfidf_score(index, queries, candidates), "score", k)


def search_cosine(
    index: DocumentIndex, queries: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank all books by TF-IDF with cosine normalisation and return the top ``k`` per query."""
    scored = score_all_matches(index, queries).withColumn(
        "score", col("score") / col("norm")
    )
    return top_k_by_score(scored, "score", k).select(*QUERY_FILE_KEY, "rank", "score")


def search_writers(index: DocumentIndex, queries: DataFrame) -> DataFrame:
    """Find writers by any part of their name, with their nationality and the number of books under that name."""
    matches = index.look_up(_explode_query_terms(index, queries), WRITER_FIELD)
    hits = matches.groupBy(*QUERY_FILE_KEY).agg(
        count("*").cast("int").alias("n_matched")
    )
    writers = index.with_stored(hits, "title", "nationality").withColumnRenamed(
        "title", "name"
    )
    authors = block_pushdown(
        index.documents.select(col("author").alias("name")), "name"
    )
    return skew_join(writers, authors.groupBy("name").count(), ["name"], "left").select(
        *QUERY_FILE_KEY,
        "name",
        "nationality",
        "n_matched",
        zeroifnull("count").alias("n_books")
    )


def search_names(index: DocumentIndex, queries: DataFrame) -> DataFrame:
    """Find files whose name, title, author or writer name contains a query term, and list the matching ``fields``."""
    hits = (
        index.look_up(_explode_query_terms(index, queries), *NAME_FIELDS)
        .groupBy(*QUERY_FILE_KEY)
        .agg(
            sort_array(collect_set("field")).alias("fields"),
            size(collect_set("term")).alias("n_matched"),
        )
    )
    files = index.with_stored(hits, "kind", "title", "author")
    return files.select(
        *QUERY_FILE_KEY, "kind", "title", "author", "fields", "n_matched"
    )


def add_snippets(results: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the abstract snippet that best matches the query for each ``search_tfidf`` result."""
    query_words = queries.select(
        "query_id", split_lowercase_words(col("query_text")).alias("query_words")
    )
    joined = skew_join(
        results.select(*QUERY_FILE_KEY, "rank", "abstract"), query_words, ["query_id"]
    )
    snippet = best_snippet(split_words(col("abstract")), col("query_words"))
    return joined.select(*QUERY_FILE_KEY, "rank", inline(array(snippet)))


def get_top_candidates(index: DocumentIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` rows of ``score_candidates`` without aggregating all postings of common terms."""
    terms, lookup_postings = index.count_terms(
        _explode_query_terms(index, queries), ABSTRACT_FIELD
    )
    weighted_terms = terms.withColumns(
        dict.fromkeys(("weight", "least", "most"), idf(index.n_documents, col("df")))
    )
    return best_sums(
        weighted_terms, lookup_postings, ["query_id"], "file_id", k
    ).withColumnRenamed("score", "weight")


def score_candidates(index: DocumentIndex, queries: DataFrame) -> DataFrame:
    """Return ``(query_id, file_id, weight)`` for books matching any query term, weighted by the terms' total IDF."""
    matches = index.look_up_counted(
        _explode_query_terms(index, queries), ABSTRACT_FIELD
    )
    return matches.groupBy(*QUERY_FILE_KEY).agg(
        F.sum(idf(index.n_documents, col("df"))).alias("weight")
    )


def with_tfidf_score(
    index: DocumentIndex, queries: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Add the TF-IDF ``score``, the book's stored fields and its ``words`` to ``(query_id, file_id)`` pairs."""
    query_words = _explode_query_words(queries)
    query_word_stats = (
        skew_join(
            index.frequencies_near(query_words),
            query_words,
            ["word"],
            right_repeats=True,
        )
        .groupBy("query_id")
        .agg(sort_array(collect_list(struct("place", "word", "cf"))).alias("asked"))
    )
    books = skew_join(
        index.with_stored(candidates, *STORED_COLUMNS[1:]),
        query_word_stats,
        ["query_id"],
        "left",
    )
    tokenized = block_pushdown(
        books.withColumn(
            "words", null_to_empty_array(split_lowercase_words(col("abstract")))
        ),
        "words",
    )
    score = sum_by(
        null_to_empty_array(col("asked")),
        lambda term: log_tf(count_occurrences(col("words"), term["word"]))
        * idf(index.n_documents, term["cf"]),
    )
    return tokenized.withColumn("score", score).drop("asked")


def score_all_matches(index: DocumentIndex, queries: DataFrame) -> DataFrame:
    """Return the TF-IDF ``score`` and the L2 ``norm`` of the TF weights for every book containing a query word."""
    query_word_key = ["query_id", "place"]
    term_counts = materialize(
        skew_join(
            explode_abstract_words(index.documents),
            _explode_query_words(queries),
            ["word"],
            right_repeats=True,
        )
        .groupBy(*query_word_key, "file_id")
        .agg(count("*").alias("tf"))
    )
    idf_weights = term_counts.groupBy(*query_word_key).agg(
        idf(index.n_documents, F.sum("tf")).alias("idf")
    )
    tf_weight = log_tf(col("tf"))
    return (
        skew_join(term_counts, idf_weights, query_word_key)
        .groupBy(*QUERY_FILE_KEY)
        .agg(
            F.sum(tf_weight * col("idf")).alias("score"),
            sqrt(F.sum(tf_weight * tf_weight)).alias("norm"),
        )
    )


def top_k_by_score(hits: DataFrame, score_col: str, k: int) -> DataFrame:
    """Rank and return each query's top ``k`` hits by ``score_col``, breaking ties by lowest ``file_id``."""
    return top_k(hits, ["query_id"], [score_desc(score_col), "file_id"], k)


def _explode_query_terms(index: DocumentIndex, queries: DataFrame) -> DataFrame:
    return queries.select(
        "query_id",
        explode(array_distinct(index.term_rule(col("query_text")))).alias("term"),
    )


def _explode_query_words(queries: DataFrame) -> DataFrame:
    """Return ``(query_id, place, word)``. A repeated word gets one row per position and is scored once for each."""
    return queries.select(
        "query_id",
        posexplode(split_lowercase_words(col("query_text"))).alias("place", "word"),
    )
