"""Build, save and open the record and document indexes, and build term sketches for hit count estimation."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from litdex.concurrency import run_concurrently
from litdex.functions.text import split_terms
from litdex.functions.word_breaks import unicode_terms
from litdex.operators.document_index import (
    ABSTRACT_FIELD,
    STORED_COLUMNS,
    SavedDocumentIndex,
    compute_document_frequencies,
    build_document_postings,
    explode_abstract_words,
    compute_collection_frequencies,
)
from litdex.operators.joins import select_affected_rows
from litdex.operators.ranking import assign_ordered_ids
from litdex.operators.record_index import (
    TERM_KEY,
    SavedRecordIndex,
    invert_term_vectors,
    mark_duplicates,
    merge_term_statistics,
    assign_book_ids,
    compute_term_statistics,
    build_term_vectors,
)
from litdex.operators.records import build_stored_records
from litdex.operators.sketches import sketch_postings
from litdex.operators.trigrams import (
    TrigramIndex,
    count_trigrams,
    build_trigram_postings,
    repartition_terms,
)
from litdex.operators.word_lists import WordList
from litdex.plans.extraction import DOCUMENTS, TEXT_FILES_DIR, read_text_files
from litdex.plans.validation import check_documents
from litdex.sources.document_files import (
    normalise_exported_documents,
    read_document_folder,
)
from litdex.sources.scratch import materialize
from litdex.sources.store import (
    Commit,
    OutputNotFoundError,
    Snapshot,
    Store,
    Table,
    find_export,
)

RECORDS = Table("records", bucket_by=("record_id",))
BOOKS = Table("books", bucket_by=("book",))
VECTORS = Table("vectors")
POSTINGS = Table(
    "postings",
    partition_by=("field",),
    sort_by=("term",),
    bucket_by=("term",),
    dense=True,
)
TERMS = Table.keyed("terms", "term", "field")

STORED_DOCUMENTS = Table("documents", bucket_by=("file_id",))
DOCUMENT_TERMS = Table("terms", sort_by=("term",), bucket_by=("term",))
FREQUENCIES = Table("frequencies", sort_by=("word",), bucket_by=("word",))
SKETCHES = Table("sketches")

TRIGRAMS = Table(
    "trigrams", partition_by=("field",), sort_by=("gram",), bucket_by=("gram",)
)
TRIGRAM_COUNTS = Table("trigram_counts")

TERM_RULES = {"plain": split_terms, "unicode": unicode_terms}

log = logging.getLogger(__name__)


def build_record_index(
    records: DataFrame, stop_words: WordList, path: str, *, trigrams: bool = False
) -> SavedRecordIndex:
    """Index ``(record_id, record_text)`` rows at ``path``, overwriting any existing index.

    Set ``trigrams`` to also save a trigram index of the vocabulary; otherwise wildcard searches build one per batch.
    """
    with Store(records.sparkSession, path).replace() as commit:
        add_records(commit, records, stop_words)
        if trigrams:
            _add_trigrams(commit, commit.read(TERMS))
    log.info("Indexed %d records at %s", commit.notes["n_records"], path)
    return open_record_index(records.sparkSession, path)


def add_records(commit: Commit, records: DataFrame, stop_words: WordList) -> None:
    """Append the stored fields, book IDs, term vectors and postings of new records, and upsert term statistics."""
    stored_records = commit.write_counting(
        RECORDS, build_stored_records(records, stop_words), "n_records"
    )
    postings = invert_term_vectors(
        commit.write(
            VECTORS,
            build_term_vectors(
                mark_duplicates(stored_records, _add_books(commit, stored_records)),
                "copy_of",
            ),
        )
    )
    term_stats = compute_term_statistics(postings)
    if commit.has(TERMS):
        existing_stats = select_affected_rows(
            commit.read(TERMS, postings), postings, TERM_KEY
        )
        if commit.has(TRIGRAMS):
            _add_trigrams(
                commit, term_stats.join(existing_stats, list(TERM_KEY), "left_anti")
            )
        term_stats = merge_term_statistics(term_stats.unionByName(existing_stats))
    run_concurrently(
        commit.spark,
        lambda: commit.write(POSTINGS, postings),
        lambda: commit.write(TERMS, term_stats),
    )


def open_record_index(spark: SparkSession, path: str) -> SavedRecordIndex:
    """Open the record index saved at ``path``; raise ``OutputNotFoundError`` if there is none."""
    snapshot = _open_index_snapshot(spark, path, RECORDS)
    return SavedRecordIndex(
        records=snapshot.read(RECORDS),
        n_records=snapshot.note("n_records"),
        vectors=snapshot.read(VECTORS),
        terms=snapshot.read(TERMS),
        read_records=partial(snapshot.read, RECORDS),
        read_postings=partial(snapshot.read, POSTINGS),
        trigrams=_load_trigram_index(snapshot),
    )


def build_document_index(
    documents: DataFrame, path: str, *, term_rule: str = "plain", trigrams: bool = False
) -> SavedDocumentIndex:
    """Index parsed documents and save their word frequencies at ``path``, overwriting any existing index.

    ``term_rule`` picks the ``TERM_RULES`` tokeniser, also used for queries. See ``build_record_index`` for ``trigrams``.
    """
    with Store(documents.sparkSession, path).replace() as commit:
        stored_documents = commit.write_counting(
            STORED_DOCUMENTS, documents.select(*STORED_COLUMNS), "n_documents"
        )
        commit.notes["term_rule"] = term_rule
        postings = build_document_postings(
            stored_documents, term_rule=TERM_RULES[term_rule]
        )
        run_concurrently(
            commit.spark,
            lambda: commit.write(
                DOCUMENT_TERMS,
                compute_document_frequencies(commit.write(POSTINGS, postings)),
            ),
            lambda: commit.write(
                FREQUENCIES,
                compute_collection_frequencies(
                    explode_abstract_words(stored_documents)
                ),
            ),
        )
        if trigrams:
            _add_trigrams(commit, commit.read(DOCUMENT_TERMS))
    log.info("Indexed %d documents at %s", commit.notes["n_documents"], path)
    return open_document_index(documents.sparkSession, path)


def index_saved_documents(
    spark: SparkSession, source_path: str, path: str, **options: str | bool
) -> SavedDocumentIndex:
    """Build an index at ``path`` from a table export, a text file export or any folder with one text file per document."""
    if export := find_export(spark, source_path, DOCUMENTS.name):
        documents = assign_ordered_ids(
            normalise_exported_documents(export.read(DOCUMENTS)),
            ["file_name", "kind"],
            "file_id",
        )
    else:
        read_files = (
            read_text_files
            if find_export(spark, source_path, TEXT_FILES_DIR)
            else read_document_folder
        )
        files = assign_ordered_ids(
            read_files(spark, source_path), ["file_name", "folder"], "file_id"
        )
        documents = check_documents(files, f"{path}/_report")
    return build_document_index(documents, path, **options)


def open_document_index(spark: SparkSession, path: str) -> SavedDocumentIndex:
    """Open the document index saved at ``path``; raise ``OutputNotFoundError`` if there is none."""
    snapshot = _open_index_snapshot(spark, path, FREQUENCIES)
    return SavedDocumentIndex(
        documents=snapshot.read(STORED_DOCUMENTS),
        n_documents=snapshot.note("n_documents"),
        read_documents=partial(snapshot.read, STORED_DOCUMENTS),
        read_postings=partial(snapshot.read, POSTINGS),
        read_terms=partial(snapshot.read, DOCUMENT_TERMS),
        read_frequencies=partial(snapshot.read, FREQUENCIES),
        term_rule=TERM_RULES[snapshot.notes.get("term_rule", "plain")],
        trigrams=_load_trigram_index(snapshot),
    )


def build_term_sketches(documents: DataFrame, path: str) -> DataFrame:
    """Write one bounded-size sketch per abstract term to ``path``, and return the saved sketches."""
    with Store(documents.sparkSession, path).replace() as commit:
        return commit.write(
            SKETCHES,
            sketch_postings(build_document_postings(documents, ABSTRACT_FIELD)),
        )


def _add_books(commit: Commit, stored_records: DataFrame) -> DataFrame:
    """Save the IDs of new books, and return the IDs of all books in ``stored_records``."""
    books = assign_book_ids(stored_records)
    if not commit.has(BOOKS):
        return commit.write(BOOKS, books)
    existing_books = materialize(
        select_affected_rows(commit.read(BOOKS, books), books, ["book"])
    )
    return existing_books.unionByName(
        commit.write(BOOKS, books.join(existing_books, "book", "left_anti"))
    )


def _add_trigrams(commit: Commit, new_terms: DataFrame) -> None:
    commit.write(
        TRIGRAM_COUNTS,
        count_trigrams(
            commit.write(TRIGRAMS, build_trigram_postings(repartition_terms(new_terms)))
        ),
    )


def _load_trigram_index(snapshot: Snapshot) -> TrigramIndex | None:
    return (
        TrigramIndex(snapshot.read(TRIGRAM_COUNTS), partial(snapshot.read, TRIGRAMS))
        if snapshot.has(TRIGRAMS)
        else None
    )


def _open_index_snapshot(
    spark: SparkSession, path: str, required_table: Table
) -> Snapshot:
    snapshot = Store(spark, path).head()
    if not snapshot.has(required_table):
        raise OutputNotFoundError(
            f"No index of this kind is saved at {path}; build it before searching."
        )
    return snapshot
