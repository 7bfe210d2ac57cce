"""Ranked search over query strings with groups, boosts, wildcards, fuzzy words, phrase slop and fields.

``litdex.functions.syntax`` describes the query syntax. A word matches if any of its terms does, and a word
or phrase without terms is ignored. A group, like the whole query, matches if all its required clauses match,
no excluded clause does, and at least one clause matches. Words and phrases score the sum of their term weights,
wildcards and fuzzy words score 1, and groups score the sum of their clauses; each score is multiplied by its boost.

All clauses of all queries are looked up in one join; groups are then evaluated bottom-up,
with one aggregation per nesting level.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    inline_outer,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from litdex.functions.phrases import matches_within_slop
from litdex.functions.scoring import score_desc, idf
from litdex.functions.syntax import parse_query
from litdex.functions.text import TermRule, split_terms
from litdex.operators.abstract_search import (
    QUERY_FILE_KEY,
    DEFAULT_TOP_K,
    top_k_by_score,
    with_tfidf_score,
)
from litdex.operators.barriers import estimate_sort_partitions
from litdex.operators.document_index import ABSTRACT_FIELD, NAME_FIELDS, DocumentIndex
from litdex.operators.joins import skew_join
from litdex.operators.near_words import join_within_two_edits
from litdex.operators.ranking import rank_within, top_k
from litdex.operators.record_index import RecordIndex
from litdex.operators.trigrams import TrigramIndex
from litdex.sources.scratch import materialize, materialize_with_metric

_GROUP_MEMBERSHIP_COLUMNS = ("query_id", "parent_no", "depth", "role", "n_required")
_LEVELS_PER_PLAN = 4

# Approximate memory size of a posting joined to its clause, as a multiple of a plain posting.
_HIT_ROW_WIDTH = 5


def search_records(index: RecordIndex, queries: DataFrame) -> DataFrame:
    """Return ``(query_id, record_id, rank, score, title, author)`` for every matching record, ranked by BM25."""
    clauses, max_depth = _parse_query_clauses(queries)
    matches = index.with_book(
        _match(
            index.look_up_weighted(_expand_clause_terms(clauses, index)),
            clauses,
            max_depth,
            "record_id",
        )
    )
    ranked = rank_within(
        matches, ["query_id"], [score_desc("score"), "record_id"], index.n_records
    )
    return ranked.select("query_id", "record_id", "rank", "score", "title", "author")


def match_records(index: RecordIndex, queries: DataFrame) -> DataFrame:
    """Return ``(query_id, record_id, book_id)`` for every matching record."""
    clauses, max_depth = _parse_query_clauses(queries)
    postings = index.look_up_books(_expand_clause_terms(clauses, index))
    unweighted = postings.withColumns(
        {"record": struct("record_id", "book_id"), "weight": lit(1.0)}
    )
    return _match(unweighted, clauses, max_depth, "record").select(
        "query_id", "record.*"
    )


def search_documents(
    index: DocumentIndex, queries: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Select each query's top ``k`` matching files by ``weight``, and rerank them by the TF-IDF of their abstracts.

    Clauses without a field search the abstract, and terms are weighted by IDF. The index has no positions,
    so a phrase matches if all its terms occur anywhere in the field. ``n_hits`` counts all matching files.
    """
    clauses, max_depth = _parse_query_clauses(
        queries.withColumn("search_field", lit(ABSTRACT_FIELD)), index.term_rule
    )
    postings = index.look_up_counted(
        _expand_clause_terms(clauses, index), ABSTRACT_FIELD, *NAME_FIELDS
    )
    hits = _score_clauses(
        postings.withColumn("weight", idf(index.n_documents, col("df"))),
        "file_id",
        col("offset"),
    )
    matches = materialize(
        _combine_clause_scores(hits, clauses, max_depth, "file_id").withColumnRenamed(
            "score", "weight"
        )
    )
    hit_counts = matches.groupBy("query_id").agg(count("*").alias("n_hits"))

    scoring_clauses = clauses.where(
        _is_exact_clause() & (col("field") == ABSTRACT_FIELD) & ~col("is_unwanted")
    )
    sorted_terms = sort_array(flatten(collect_list("terms")))
    query_texts = materialize(
        scoring_clauses.groupBy("query_id").agg(
            array_join(sorted_terms, " ").alias("query_text")
        )
    )
    scored = with_tfidf_score(
        index,
        query_texts,
        top_k_by_score(matches, "weight", k).drop("rank").join(hit_counts, "query_id"),
    )
    ranked = top_k(
        scored, ["query_id"], [score_desc("score"), score_desc("weight"), "file_id"], k
    )
    return ranked.select(
        *QUERY_FILE_KEY, "rank", "score", "weight", "n_hits", "kind", "title", "author"
    )


def _match(
    postings: DataFrame, clauses: DataFrame, max_depth: int, id_col: str
) -> DataFrame:
    """Evaluate the clauses on their weighted, positional postings and return ``(query_id, <id_col>, score)``."""
    hits = _score_clauses(postings, id_col, struct("offset", "positions"))
    hits = hits.where(
        (col("kind") != "phrase") | matches_within_slop(col("found"), col("slack"))
    )
    return _combine_clause_scores(hits, clauses, max_depth, id_col)


def _is_exact_clause() -> Column:
    """Return whether a clause matches its terms exactly, without wildcard or fuzzy expansion."""
    return col("kind").isin("word", "phrase")


def _parse_query_clauses(
    queries: DataFrame, term_rule: TermRule = split_terms
) -> tuple[DataFrame, int]:
    """Return the clauses, each with its group's ``n_required``, and their maximum depth; skip empty words and phrases."""
    exploded_clause = inline_outer(
        parse_query(col("query_text"), col("search_field"), term_rule)
    )
    clauses = queries.select("query_id", exploded_clause)
    n_required = count_if(col("role") == "required").over(
        Window.partitionBy("query_id", "parent_no")
    )
    valid_clauses = clauses.where(~_is_exact_clause() | (size("terms") > 0)).withColumn(
        "n_required", n_required
    )
    return materialize_with_metric(valid_clauses, F.max("depth"))


def _expand_clause_terms(
    clauses: DataFrame, index: RecordIndex | DocumentIndex
) -> DataFrame:
    """Expand each clause into index terms, each with its ``offset`` among the clause's ``n_terms``."""
    kind = col("kind")
    query_words = clauses.select(
        "*", size("terms").alias("n_terms"), posexplode("terms").alias("offset", "word")
    )
    query_words = query_words.drop("terms")

    vocabulary = (
        index.vocabulary() if index.trigrams else materialize(index.vocabulary())
    )
    wildcard_terms = (index.trigrams or TrigramIndex.of(vocabulary)).expand(
        query_words.where(kind == "wildcard")
    )
    fuzzy_terms = join_within_two_edits(
        vocabulary, query_words.where(kind == "fuzzy")
    ).where("distance <= slack")
    exact_terms = query_words.where(_is_exact_clause()).withColumn("term", col("word"))
    return materialize(
        exact_terms.unionByName(wildcard_terms)
        .unionByName(fuzzy_terms.drop("distance"))
        .drop("word")
    )


def _score_clauses(
    postings: DataFrame, id_col: str, position_info: Column
) -> DataFrame:
    """Return one scored row per id and matched clause; ``found`` lists the ``position_info`` of a phrase's terms."""
    if (n_partitions := estimate_sort_partitions(postings, _HIT_ROW_WIDTH)) > 1:
        # collect_list sorts the rows; repartition so the sort is not skewed onto the few tasks that read frequent terms.
        postings = postings.repartition(n_partitions, "query_id", id_col)
    is_phrase = col("kind") == "phrase"
    return (
        postings.groupBy(
            *_GROUP_MEMBERSHIP_COLUMNS,
            "part_no",
            "kind",
            "n_terms",
            "slack",
            "boost",
            id_col,
        )
        .agg(
            when(_is_exact_clause(), F.sum("weight")).otherwise(1.0).alias("score"),
            sort_array(collect_list(when(is_phrase, position_info))).alias("found"),
        )
        .where(~is_phrase | (size("found") == col("n_terms")))
    )


def _combine_clause_scores(
    clause_scores: DataFrame, clauses: DataFrame, max_depth: int, id_col: str
) -> DataFrame:
    """Aggregate clause scores bottom-up through their groups into ``(query_id, <id_col>, score)``."""

    def apply_boost(df: DataFrame) -> DataFrame:
        return df.select(
            *_GROUP_MEMBERSHIP_COLUMNS,
            id_col,
            (col("score") * col("boost")).alias("score"),
        )

    def evaluate_groups(hits: DataFrame) -> DataFrame:
        role = col("role")
        is_match = (count_if(role == "required") == col("n_required")) & ~bool_or(
            role == "excluded"
        )
        return (
            hits.groupBy("query_id", "parent_no", "n_required", id_col)
            .agg(is_match.alias("is_met"), F.sum("score").alias("score"))
            .where("is_met")
            .select("query_id", col("parent_no").alias("part_no"), id_col, "score")
        )

    groups = clauses.where(col("kind") == "group")
    clause_hits = (
        materialize(apply_boost(clause_scores))
        if max_depth > 1
        else apply_boost(clause_scores)
    )
    hits = clause_hits.where(col("depth") == max_depth)
    for depth in reversed(range(1, max_depth)):
        group_hits = skew_join(evaluate_groups(hits), groups, ["query_id", "part_no"])
        hits = apply_boost(group_hits).unionByName(
            clause_hits.where(col("depth") == depth)
        )
        if depth % _LEVELS_PER_PLAN == 0:
            hits = materialize(hits)
    return evaluate_groups(hits).drop("part_no")
