"""Streaming jobs that process incoming book records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from litdex.operators.fielded_search import find_records_matching_all_clauses
from litdex.operators.record_index import ScannedRecordIndex
from litdex.operators.records import build_stored_records
from litdex.operators.word_lists import WordList
from litdex.plans.indexing import add_records
from litdex.sources.store import Commit, Table
from litdex.streaming.runner import build_store_writer

ALERTS_TABLE = Table("alerts")


def index_records(
    records: DataFrame, output: str, stop_words: WordList
) -> DataStreamWriter:
    """Add incoming records to the index at ``output``, which stays searchable through ``open_record_index``."""
    return build_store_writer(
        records, output, lambda batch, commit: add_records(commit, batch, stop_words)
    )


def raise_alerts(
    records: DataFrame, output: str, stop_words: WordList, searches: DataFrame
) -> DataStreamWriter:
    """Append a row to ``ALERTS_TABLE`` for each match between a saved fielded search and an incoming record."""

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        commit.write(
            ALERTS_TABLE,
            find_records_matching_all_clauses(
                ScannedRecordIndex(build_stored_records(batch, stop_words)), searches
            ),
        )

    return build_store_writer(records, output, process_batch)
