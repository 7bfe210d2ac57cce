"""Extract books and writers from an XML dump into a document table, individual text files or a record file."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from litdex.functions.facts import DEFAULT_RULES, ExtractionRules
from litdex.operators.catalogue import to_records, enrich_books, extract_entities
from litdex.operators.documents import build_documents
from litdex.operators.word_lists import WordList
from litdex.sources.document_files import FOLDERS, format_documents
from litdex.sources.named_files import (
    is_valid_file_name,
    read_named_files,
    write_named_files,
)
from litdex.sources.record_files import RECORD_FILE, read_record_files, write_records
from litdex.sources.scratch import materialize
from litdex.sources.store import OutputNotFoundError, Store, Table, find_export
from litdex.sources.xml_dump import ingest_pages

DOCUMENTS = Table("documents", partition_by=("kind",))
TEXT_FILES_DIR = "files"
EXCLUDED_PAGES = Table("set_aside")

log = logging.getLogger(__name__)


def write_documents(
    spark: SparkSession,
    dump_path: str,
    genres: WordList,
    stop_words: WordList,
    output: str,
    rules: ExtractionRules = DEFAULT_RULES,
) -> DataFrame:
    """Write one document per book and writer in the dump, and return the saved documents.

    The table is partitioned by ``kind``, and each book includes its word histogram. Invalid XML
    elements are quarantined alongside it. Overwrites the output of any previous run.
    """
    with Store(spark, output).replace() as commit:
        return commit.write(
            DOCUMENTS,
            build_documents(ingest_pages(commit, dump_path), genres, stop_words, rules),
        )


def read_documents(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest ``write_documents`` export from its output path or its ``documents`` folder."""
    export = find_export(spark, output, DOCUMENTS.name)
    if not export:
        raise OutputNotFoundError(f"No documents have been exported to {output}.")
    return export.read(DOCUMENTS)


def write_text_files(
    spark: SparkSession,
    dump_path: str,
    genres: WordList,
    stop_words: WordList,
    output: str,
    rules: ExtractionRules = DEFAULT_RULES,
) -> DataFrame:
    """Write each book and writer in the dump to a text file named after its title, and return the saved files.

    Executors write the files to the ``books`` and ``writers`` folders. Documents whose file names are
    too long go to the ``set_aside`` table instead, and invalid XML elements are quarantined.
    Overwrites the output of any previous run.
    """
    with Store(spark, output).replace() as commit:
        files = materialize(
            format_documents(
                build_documents(
                    ingest_pages(commit, dump_path), genres, stop_words, rules
                )
            )
        )
        has_valid_name = is_valid_file_name(col("file_name"))
        write_named_files(
            files.where(has_valid_name), commit.new_folder(TEXT_FILES_DIR), FOLDERS
        )
        commit.write_counting(
            EXCLUDED_PAGES, files.where(~has_valid_name), "n_set_aside"
        )
    if n_excluded := commit.notes["n_set_aside"]:
        log.warning(
            "Set aside %d documents for their names, see %s",
            n_excluded,
            commit.folder(EXCLUDED_PAGES.name),
        )
    return read_text_files(spark, output)


def read_text_files(spark: SparkSession, output: str) -> DataFrame:
    """Return ``(folder, file_name, file_text)`` for each file in the latest ``write_text_files`` export."""
    export = find_export(spark, output, TEXT_FILES_DIR)
    if not export:
        raise OutputNotFoundError(f"No text files have been exported to {output}.")
    return read_named_files(spark, export.folder(TEXT_FILES_DIR), FOLDERS)


def write_record_file(
    spark: SparkSession,
    dump_path: str,
    output: str,
    rules: ExtractionRules = DEFAULT_RULES,
) -> DataFrame:
    """Write one record per book and matching writer in the dump, and return the saved ``record_text`` rows.

    Invalid XML elements are quarantined alongside the records. Overwrites the output of any
    previous run.
    """
    with Store(spark, output).replace() as commit:
        entities = materialize(
            extract_entities(
                ingest_pages(commit, dump_path), "lead", lookup=rules.lookup
            )
        )
        write_records(
            to_records(enrich_books(entities, "lead")), commit.new_folder(RECORD_FILE)
        )
    return read_record_files(spark, output)
