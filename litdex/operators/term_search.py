"""Phrase, required/excluded, prefix and fuzzy searches over one field of the record index.

Each takes a batch of ``(query_id, search_field, query_text)`` and returns one row per query and record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    reduce,
    regexp_extract,
    rtrim,
    size,
    struct,
    transform,
)

from litdex.functions.arrays import count_occurrences
from litdex.functions.text import split_terms, split_words, trim
from litdex.operators.near_words import join_within_two_edits
from litdex.operators.record_index import RecordIndex
from litdex.sources.scratch import materialize

REQUIRED = "+"
EXCLUDED = "-"


def find_phrases(index: RecordIndex, queries: DataFrame) -> DataFrame:
    """Find records that contain the query's terms at consecutive positions."""
    tokenised = _select_query_field(
        queries, split_terms(col("query_text")).alias("terms")
    )
    query_terms = tokenised.select(
        "query_id",
        "field",
        size("terms").alias("n_terms"),
        posexplode("terms").alias("offset", "term"),
    )
    start_positions = transform("positions", lambda position: position - col("offset"))
    candidates = (
        index.look_up(query_terms)
        .groupBy("query_id", "n_terms", "record_id")
        .agg(collect_list(start_positions).alias("starts"))
        .where(size("starts") == col("n_terms"))
    )
    common_starts = reduce(
        "starts", col("starts")[0], lambda acc, starts: array_intersect(acc, starts)
    )
    occurrences = candidates.select(
        "query_id", "record_id", explode(array(common_starts)).alias("agreed")
    )
    return occurrences.where(size("agreed") > 0).select(
        "query_id",
        "record_id",
        size("agreed").alias("n_occurrences"),
        array_min("agreed").alias("first_position"),
    )


def find_required_excluded(index: RecordIndex, queries: DataFrame) -> DataFrame:
    """Find records with every ``+word``, no ``-word`` and, if nothing is required, at least one optional word."""

    def parse_clause(token: Column) -> Column:
        return struct(
            regexp_extract(token, r"\A[+-]", 0).alias("sign"),
            split_terms(token).alias("terms"),
        )

    clauses = F.filter(
        transform(split_words(col("query_text")), parse_clause),
        lambda clause: size(clause["terms"]) > 0,
    )
    n_required = count_occurrences(col("pieces.sign"), lit(REQUIRED)).alias(
        "n_required"
    )
    query_terms = (
        _select_query_field(queries, clauses.alias("pieces"))
        .select(
            "query_id",
            "field",
            n_required,
            posexplode_outer("pieces").alias("piece_no", "piece"),
        )
        .select(
            "query_id",
            "field",
            "n_required",
            "piece_no",
            "piece.sign",
            explode("piece.terms").alias("term"),
        )
    )
    sign = col("sign")
    return (
        index.look_up(query_terms)
        .select("query_id", "n_required", "record_id", "piece_no", "sign")
        .distinct()
        .groupBy("query_id", "n_required", "record_id")
        .agg(
            satisfies_boolean_operators(sign).alias("meets"),
            count_if(sign == "").cast("int").alias("n_optional"),
        )
        .where("meets")
        .select("query_id", "record_id", "n_optional")
    )


def find_prefixes(index: RecordIndex, queries: DataFrame) -> DataFrame:
    """Find records with any term that starts with the query text, ignoring trailing ``*``."""
    prefixes = _select_query_field(
        queries, _normalise_query_word("*").alias("prefix")
    ).where(col("prefix") != "")
    postings = index.look_up_beginnings(prefixes, "prefix")
    return postings.groupBy("query_id", "record_id").agg(
        count_distinct("term").cast("int").alias("n_terms"),
        F.sum("tf").alias("total_tf"),
        F.min("term").alias("first_term"),
    )


def find_fuzzy(index: RecordIndex, queries: DataFrame) -> DataFrame:
    """Find records with any term within edit distance 2 of the query text, ignoring trailing ``~``."""
    words = _select_query_field(
        queries, _normalise_query_word("~").alias("word")
    ).where(col("word") != "")
    fuzzy_terms = materialize(join_within_two_edits(index.vocabulary(), words))
    return (
        index.look_up(fuzzy_terms)
        .groupBy("query_id", "record_id")
        .agg(
            F.min(struct("distance", "term")).alias("best"),
            count("*").cast("int").alias("n_terms"),
        )
        .select(
            "query_id",
            "record_id",
            col("best.term").alias("best_term"),
            "best.distance",
            "n_terms",
        )
    )


def satisfies_boolean_operators(sign: Column) -> Column:
    """Return an aggregate checking that a record matches all ``n_required`` required clauses and no excluded one."""
    return (count_if(sign == REQUIRED) == col("n_required")) & ~bool_or(
        sign == EXCLUDED
    )


def _select_query_field(queries: DataFrame, query_expr: Column) -> DataFrame:
    return queries.select("query_id", col("search_field").alias("field"), query_expr)


def _normalise_query_word(operator: str) -> Column:
    return rtrim(lower(trim(col("query_text"))), lit(operator))
