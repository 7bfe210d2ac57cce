"""Run a batch of search queries against a saved index and write the results."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from litdex.operators import abstract_search, fielded_search, syntax_search, term_search
from litdex.operators.document_index import DocumentIndex
from litdex.plans.indexing import open_document_index, open_record_index
from litdex.sources.results import book_block, save_results, score_line


@dataclass(frozen=True)
class SearchMode:
    """The index loader, search function and, for ranked searches, hit formatter of a search mode.

    A mode handles queries whose ``query_mode`` equals ``typed_as`` if set, or the mode's own name otherwise.
    """

    open_index: Callable[[SparkSession, str], Any]
    search: Callable[[Any, DataFrame], DataFrame]
    layout: Callable[[], Column] | None = None
    typed_as: str | None = None

    def answer(self, queries: DataFrame, index_path: str) -> DataFrame:
        """Run ``queries`` against the index at ``index_path`` and return the hits."""
        return self.search(self.open_index(queries.sparkSession, index_path), queries)


def _search_abstracts(index: DocumentIndex, queries: DataFrame) -> DataFrame:
    ranked = abstract_search.search_tfidf(index, queries)
    return ranked.select(
        "query_id", "file_id", "file_name", "rank", "score", "title", "author"
    )


SEARCH_MODES = {
    "fielded": SearchMode(open_record_index, fielded_search.search, book_block),
    "operators": SearchMode(
        open_record_index,
        fielded_search.search_with_operators,
        book_block,
        typed_as="fielded",
    ),
    "syntax": SearchMode(open_record_index, syntax_search.search_records, score_line),
    "phrase": SearchMode(open_record_index, term_search.find_phrases),
    "boolean": SearchMode(open_record_index, term_search.find_required_excluded),
    "prefix": SearchMode(open_record_index, term_search.find_prefixes),
    "fuzzy": SearchMode(open_record_index, term_search.find_fuzzy),
    "abstract": SearchMode(open_document_index, _search_abstracts, score_line),
    "document": SearchMode(
        open_document_index, syntax_search.search_documents, score_line
    ),
    "writer": SearchMode(open_document_index, abstract_search.search_writers),
    "names": SearchMode(open_document_index, abstract_search.search_names),
}


def filter_by_mode(queries: DataFrame, mode: str) -> DataFrame:
    """Return the queries whose ``query_mode`` is ``mode``."""
    return queries.where(col("query_mode") == mode)


def run_searches(
    queries: DataFrame, mode: str, index_path: str, output: str
) -> DataFrame:
    """Run the queries for one of the ``SEARCH_MODES``, write the results to ``output`` and return the hits."""
    mode_queries = filter_by_mode(queries, SEARCH_MODES[mode].typed_as or mode)
    return save_results(
        mode_queries,
        SEARCH_MODES[mode].answer(mode_queries, index_path),
        SEARCH_MODES[mode].layout,
        output,
    )
