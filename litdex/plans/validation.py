"""Parse record and document files, and write a validation report of the invalid ones."""

import logging

from pyspark.sql import DataFrame

from litdex.sources.document_files import parse_documents, unrecognised_files
from litdex.sources.record_files import incomplete_records, parse_records
from litdex.sources.store import Store, Table

INCOMPLETE_RECORDS = Table("incomplete_records")
UNRECOGNISED_FILES = Table("unrecognised_files")

log = logging.getLogger(__name__)


def check_records(records: DataFrame, output: str) -> DataFrame:
    """Parse and return all records, reporting those missing any of the seven expected lines to ``output``."""
    parsed = parse_records(records)
    _write_report(INCOMPLETE_RECORDS, incomplete_records(parsed), output)
    return parsed


def check_documents(files: DataFrame, output: str) -> DataFrame:
    """Parse and return all files, reporting those that are neither a book nor a writer to ``output``."""
    parsed = parse_documents(files)
    _write_report(UNRECOGNISED_FILES, unrecognised_files(parsed), output)
    return parsed


def _write_report(table: Table, invalid_rows: DataFrame, output: str) -> None:
    with Store(invalid_rows.sparkSession, output).replace() as commit:
        commit.write_counting(table, invalid_rows, "n_findings")
    log.info(
        "%s: %d, listed in %s",
        table.name,
        commit.note("n_findings"),
        commit.folder(table.name),
    )
