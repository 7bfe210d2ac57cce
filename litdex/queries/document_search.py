"""Queries that run batch searches over the document files and evaluate search quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from litdex.operators import abstract_search, search_quality, sketches
from litdex.plans.indexing import build_document_index, build_term_sketches
from litdex.plans.searching import run_searches
from litdex.queries.inputs import Inputs
from litdex.sources.scratch import scratch_path


def abstract_search_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the document index, retrieve the top 100 candidates per abstract query and rerank them by TF-IDF."""
    inputs = Inputs(spark, data_dir)
    index_path = scratch_path(spark, "index")
    build_document_index(inputs.documents(), index_path)
    hits = run_searches(
        inputs.table("search_queries"),
        "abstract",
        index_path,
        scratch_path(spark, "results"),
    )
    return hits.drop("file_name")


def document_field_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the document index, run the queries with field and operator syntax, and rank the top 100 files for each."""
    inputs = Inputs(spark, data_dir)
    index_path = scratch_path(spark, "index")
    build_document_index(inputs.documents(), index_path, trigrams=True)
    return run_searches(
        inputs.table("operator_queries"),
        "document",
        index_path,
        scratch_path(spark, "results"),
    )


def abstract_search_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all books for each abstract query by cosine-normalised TF-IDF, and return the top 100."""
    inputs = Inputs(spark, data_dir)
    return abstract_search.search_cosine(
        inputs.document_index(), inputs.searches("abstract")
    )


def writer_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find writers by any part of their name."""
    inputs = Inputs(spark, data_dir)
    return abstract_search.search_writers(
        inputs.document_index(), inputs.searches("writer")
    )


def name_mention_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each writer query to all files authored by or named after that writer."""
    inputs = Inputs(spark, data_dir)
    return abstract_search.search_names(
        inputs.document_index(), inputs.searches("writer")
    )


def search_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching 12-word snippet for each of the top 10 books per abstract query."""
    inputs = Inputs(spark, data_dir)
    queries = inputs.searches("abstract")
    results = abstract_search.search_tfidf(inputs.document_index(), queries)
    return abstract_search.add_snippets(
        results.where(col("rank") <= search_quality.FIRST_PAGE_SIZE), queries
    )


def approx_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sketch per term, and estimate each abstract query's hit count from the sketches alone."""
    inputs = Inputs(spark, data_dir)
    term_sketches = build_term_sketches(inputs.books(), scratch_path(spark, "sketches"))
    return sketches.estimate_hits(term_sketches, inputs.searches("abstract"))


def candidate_cut_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of the true top 10 books each abstract query misses by ranking only 100 candidates."""
    inputs = Inputs(spark, data_dir)
    return search_quality.measure_candidate_recall(
        inputs.document_index(), inputs.searches("abstract")
    )


def search_quality_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG per query for the TF-IDF ranking of the books that have manual relevance judgments."""
    inputs = Inputs(spark, data_dir)
    judgments = inputs.table("search_judgments")
    return search_quality.measure_ndcg(
        search_quality.score_graded_pairs(
            inputs.document_index(), inputs.searches("abstract"), judgments
        )
    )
