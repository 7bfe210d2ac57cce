"""Queries that run batches of searches against the book records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from litdex.functions.syntax import parse_query
from litdex.operators import fielded_search as fielded
from litdex.operators import syntax_search, term_search
from litdex.operators.record_index import ScannedRecordIndex
from litdex.plans.indexing import build_record_index
from litdex.plans.searching import filter_by_mode, run_searches
from litdex.queries.inputs import Inputs
from litdex.sources.scratch import scratch_path


def split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each fielded search into one row per clause, with its field and terms."""
    return fielded.explode_clauses(Inputs(spark, data_dir).searches("fielded")).drop(
        "n_clauses"
    )


def fielded_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the record index, then run the fielded searches and rank results by keyword count."""
    return _index_and_search(Inputs(spark, data_dir), "search_queries", "fielded")


def book_operator_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the record index, then run the fielded searches with operators, returning one result per book."""
    return _index_and_search(Inputs(spark, data_dir), "operator_queries", "operators")


def clause_search_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each fielded search clause independently and return its top 100,000 records by BM25 score."""
    inputs = Inputs(spark, data_dir)
    return fielded.rank_clauses(inputs.record_index(), inputs.searches("fielded"))


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fielded search's hits per clause and explain why a search returns no results."""
    inputs = Inputs(spark, data_dir)
    return fielded.explain_matches(inputs.record_index(), inputs.searches("fielded"))


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre and country facet counts for each fielded search's results."""
    inputs = Inputs(spark, data_dir)
    return fielded.count_facets(
        fielded.search(inputs.record_index(), inputs.searches("fielded"))
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that contain an exact match for a quoted phrase."""
    inputs = Inputs(spark, data_dir)
    return term_search.find_phrases(
        ScannedRecordIndex(inputs.stored_records()), inputs.searches("phrase")
    )


def required_excluded_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that contain every ``+word`` and no ``-word``, and count the optional terms they match."""
    inputs = Inputs(spark, data_dir)
    return term_search.find_required_excluded(
        ScannedRecordIndex(inputs.stored_records()), inputs.searches("boolean")
    )


def prefix_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that contain a term starting with the query prefix."""
    inputs = Inputs(spark, data_dir)
    return term_search.find_prefixes(
        ScannedRecordIndex(inputs.stored_records()), inputs.searches("prefix")
    )


def fuzzy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that contain a term within an edit distance of two from the query term."""
    inputs = Inputs(spark, data_dir)
    return term_search.find_fuzzy(inputs.record_index(), inputs.searches("fuzzy"))


def full_syntax_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank records for searches that combine groups, boosts, wildcards, proximity phrases and fields."""
    inputs = Inputs(spark, data_dir)
    return syntax_search.search_records(
        inputs.record_index(), inputs.searches("syntax")
    )


def syntax_query_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each full-syntax search into groups, phrases and terms, with their field, role and boost."""
    inputs = Inputs(spark, data_dir)
    search_queries_df, operator_queries_df = (
        filter_by_mode(inputs.table(table_name), "syntax").withColumn(
            "source", lit(table_name)
        )
        for table_name in ("search_queries", "operator_queries")
    )
    parts = inline(parse_query(col("query_text"), col("search_field")))
    return (
        search_queries_df.unionByName(operator_queries_df)
        .select("source", "query_id", parts)
        .drop("depth", "is_unwanted")
    )


def _index_and_search(inputs: Inputs, query_table: str, mode: str) -> DataFrame:
    index_path = scratch_path(inputs.spark, "index")
    build_record_index(
        inputs.texts("book_records"),
        inputs.stop_words(),
        index_path,
        trigrams=mode == "operators",
    )
    return run_searches(
        inputs.table(query_table),
        mode,
        index_path,
        scratch_path(inputs.spark, "results"),
    )
