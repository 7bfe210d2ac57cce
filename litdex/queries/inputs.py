"""Load the tables of a data directory and prepare them as operator inputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from litdex.operators.catalogue import extract_entities
from litdex.operators.document_index import (
    STORED_COLUMNS,
    DocumentIndex,
    ScannedDocumentIndex,
)
from litdex.operators.documents import classify_pages
from litdex.operators.record_index import RecordIndex, ScannedRecordIndex
from litdex.operators.records import build_stored_records
from litdex.operators.word_lists import WordList
from litdex.plans.searching import filter_by_mode
from litdex.sources.document_files import parse_documents
from litdex.sources.record_files import parse_records
from litdex.sources.scratch import materialize_with_metric, scratch_path
from litdex.sources.tables import read_table, read_text_table
from litdex.sources.xml_elements import write_dump


@dataclass(frozen=True)
class Inputs:
    """Accessors for a data directory containing the tables in ``litdex.sources.tables.SCHEMAS``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table as it is stored."""
        return read_table(self.spark, self.data_dir, name)

    def texts(self, name: str) -> DataFrame:
        """Read a table for downstream text parsing."""
        return read_text_table(self.spark, self.data_dir, name)

    def genres(self) -> WordList:
        """Return the genre list."""
        return WordList(self.table("genre_list"))

    def stop_words(self) -> WordList:
        """Return the stop word list."""
        return WordList(self.table("stop_words"))

    def searches(self, mode: str) -> DataFrame:
        """Return the search queries with the given mode."""
        return filter_by_mode(self.table("search_queries"), mode)

    def dump(self) -> str:
        """Write the ``dump_xml`` elements as dump files in the scratch directory."""
        return write_dump(self.texts("dump_xml"), scratch_path(self.spark, "dump"))

    def classified_pages(self) -> DataFrame:
        """Return the pages classified by kind."""
        return classify_pages(self.texts("dump_pages"), self.genres())

    def entities(self) -> DataFrame:
        """Return the book and writer entities extracted from the pages' lead sections."""
        return extract_entities(self.texts("dump_pages"))

    def parsed_records(self) -> DataFrame:
        """Return the book records parsed into raw field values."""
        return parse_records(self.texts("book_records"))

    def stored_records(self) -> DataFrame:
        """Return the book records with normalised fields and keywords."""
        return build_stored_records(self.texts("book_records"), self.stop_words())

    def record_index(self) -> RecordIndex:
        """Return an index over materialized records, for searches that scan them multiple times."""
        stored_df, n_records = materialize_with_metric(
            self.stored_records(), count("*")
        )
        return ScannedRecordIndex(stored_df, n_records)

    def documents(self) -> DataFrame:
        """Return the parsed document files."""
        return parse_documents(self.texts("doc_files"))

    def books(self) -> DataFrame:
        """Return the parsed book documents."""
        return self.documents().where(col("kind") == "book")

    def document_index(self) -> DocumentIndex:
        """Return an index over the document files."""
        return ScannedDocumentIndex(
            self.documents().select(*STORED_COLUMNS), self.table("doc_files").count()
        )
